"""The user-agent rules on a hand-traced catalogue: agent, rule, type, os, subscriber count, visitor id."""

import hashlib

import pytest
from pyspark.sql import functions as F

from trafficlens.functions import agents as A

# Made-up user agents shaped like real clients, with what each must give:
# (user agent, agent, type, os, mult, who the visitor is)
CATALOGUE = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36", "Chrome", "browser", "Windows", 1, "client"),
    ("Mozilla/5.0 (X11; Linux x86_64) Gecko/20100101 Firefox/121.0", "Firefox", "browser", "Linux", 1, "client"),
    ("Mozilla/5.0 (Macintosh) Version/17.1 Safari/605.1", "Safari", "browser", "macOS", 1, "client"),
    ("Mozilla/5.0 (iPhone; like Mac OS X) Version/17.1 Mobile/15E148 Safari/604.1", "Safari", "browser", "iOS", 1, "client"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36 Edg/120.0", "Edg", "browser", "Windows", 1, "client"),
    ("Mozilla/5.0 (Linux; Android 13) SamsungBrowser/23.0 Chrome/115.0 Mobile Safari/537.36", "SamsungBrowser", "browser", "Android", 1, "client"),
    ("Mozilla/5.0 (compatible; Examplebot/2.1; +http://example.com/bot.html)", "Examplebot", "bot", None, 1, "client"),
    ("Mozilla/5.0 (Linux; Android 6.0.1; Pocket 5 Build/M2) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Mobile Safari/537.36 "
     "(compatible; Findbot/2.1; +http://find.example/bot)", "Findbot", "bot", "Android", 1, "client"),
    ("Mozilla/5.0 AppleWebKit/537.36 (KHTML, like Gecko; compatible; seekbot/2.0; +http://seek.example/bot) Chrome/120.0 Safari/537.36",
     "seekbot", "bot", None, 1, "client"),
    ("Mozilla/5.0 AppleWebKit/537.36 (KHTML, like Gecko; compatible; ReadBot/1.1; +https://read.example/bot)", "ReadBot", "bot", None, 1, "client"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15) AppleWebKit/605.1 (KHTML, like Gecko) Version/13.1 Safari/605.1 (Pearbot/0.1; +http://pear.example)",
     "Pearbot", "bot", "macOS", 1, "client"),
    ("Mozilla/5.0 (Linux; Android 9; Pocket Build/9) AppleWebKit/537.36 Chrome/99.0 Mobile Safari/537.36", "Chrome", "browser", "Android", 1, "client"),
    ("Mozilla/5.0 (Windows NT 10.0; WOW64; Trident/7.0; rv:11.0) like Gecko", "MSIE", "browser", "Windows", 1, "client"),
    ("Mozilla/5.0 (compatible; MSIE 10.0; Windows NT 6.2; Trident/6.0)", "MSIE", "browser", "Windows", 1, "client"),
    ("Mozilla/5.0", None, "browser", None, 1, "client"),
    ("Example Robot/1.0", "Example Robot", "bot", None, 1, "client"),
    ("curl/8.4.0", "curl", "bot", None, 1, "client"),
    ("LinkProbe v2.3", "LinkProbe", "bot", None, 1, "client"),
    ("Uptime Monitor", "Uptime Monitor", "bot", None, 1, "client"),
    ('"Wget/1.21"', "Wget", "bot", None, 1, "client"),
    ("", None, "bot", None, 1, "client"),
    ("Feedwell feed-id:1100 - 192 subscribers", "Feedwell", "feed", None, 192, "aggregator Feedwell 1100"),
    ("Feedwell feed-id:2200 - 7 subscribers", "Feedwell", "feed", None, 7, "aggregator Feedwell 2200"),
    ("Newspile Feed Fetcher - 54 subscribers - https://example.com/site/1", "Newspile Feed Fetcher", "feed", None, 54, "aggregator Newspile Feed Fetcher"),
    ("Newspile Feed Fetcher - 2 subscribers - https://example.com/site/2", "Newspile Feed Fetcher", "feed", None, 2, "aggregator Newspile Feed Fetcher"),
    ("Tidy Little RSS/23.04 (https://example.org/)", "Tidy Little RSS", "feed", None, 1, "client"),
    ("aa1b2c3d-0000-4000-8000-0123456789ab/42 Reedy/5.4 Darwin/23.1", "Reedy", "bot", "macOS", 1, "client"),
    ("0a1b2c3d-0000-4000-8000-0123456789ab/42 Reedy/5.4 Darwin/23.1", "Reedy", "bot", "macOS", 1, "client"),
]
IP = "192.0.2.7"


def hash_id(text: str) -> str:
    h = hashlib.sha256(text.encode()).hexdigest()[:32]
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(i, row[0]) for i, row in enumerate(CATALOGUE)], "i int, ua string")
    named = df.withColumn("agent", A.agent(F.col("ua")))
    out = named.select(
        "i",
        "agent",
        A.client_type(F.col("ua"), F.col("agent")).alias("type"),
        A.operating_system(F.col("ua")).alias("os"),
        A.subscriber_count(F.col("ua")).alias("mult"),
        A.fingerprint(F.lit(IP), F.col("ua"), F.col("agent")).alias("uniq"),
    )
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CATALOGUE)))
def test_catalogue_row(classified, i):
    ua, agent, kind, os_name, mult, visitor = CATALOGUE[i]
    got = classified[i]
    assert (got["agent"], got["type"], got["os"], got["mult"]) == (agent, kind, os_name, mult)
    word, _, rest = visitor.partition(" ")
    feed = rest.removeprefix(agent or "").strip()
    parts = [word, IP, ua] if word == "client" else [word, agent, *([feed] if feed else [])]
    assert got["uniq"] == hash_id("\n".join(parts))


@pytest.mark.parametrize(
    "ua, expected",
    [
        ("1,234 subscribers", 234),
        ("9" * 20 + " subscribers", 1),
        ("7  subscribers", 1),
        ("Feedwell feed-id:7 - 192 Subscribers", 192),
        ("reader (0 subscribers)", 0),
        (None, 1),
        ("", 1),
    ],
)
def test_subscriber_count(spark, ua, expected):
    df = spark.createDataFrame([(ua,)], "ua string")
    assert df.select(A.subscriber_count(F.col("ua"))).first()[0] == expected


@pytest.mark.parametrize(
    "referrer, expected",
    [
        ("https://WWW.www.Example.com:8/a b", "example.com"),
        ("android-app://com.example.app/", "com.example.app"),
        ("https://user:pw@Deep.Link.example:8443/a b", "deep.link.example"),
        ("ANDROID-APP://Com.Reader.Example/", "Com.Reader.Example"),
        ("example.com/a", None),
        ("//example.com", None),
        ("https://", None),
        ("/blog/", None),
        ("", None),
        (None, None),
        ("https://www.", None),
        ("https://a.example:65535/x", "a.example"),
        ("https://a.example:00080", "a.example"),
        ("https://a.example:65536/x", None),
        ("https://a.example:99999/x", None),
        ("http://sub.site.example?q=1", "sub.site.example"),
    ],
)
def test_referrer_domain(spark, referrer, expected):
    df = spark.createDataFrame([(referrer,)], "r string")
    assert df.select(A.referrer_domain(F.col("r"))).first()[0] == expected


def test_non_ascii_user_agents_take_the_full_patterns(spark):
    # Made-up user agents with non-ASCII text around the matched words.
    rows = [("Überbot/1.0 (ünïcode)",), ("Lecteur RSS — été",), ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36 ✓",)]
    df = spark.createDataFrame(rows, "ua string")
    got = df.select(
        A.agent(F.col("ua")).alias("a"), A.client_type(F.col("ua"), A.agent(F.col("ua"))).alias("t")
    ).collect()
    assert got[0]["a"] == "Überbot" and got[0]["t"] == "bot"
    assert got[1]["t"] == "feed"
    assert got[2]["t"] == "browser"
