"""URL verdicts against plain versions of the rules and of the character models; urls are made up for the tests."""

import math
import re
from collections import Counter, defaultdict

from trafficlens.llm.urls import RULES, judged, model_ratios

URLS = [
    "http://a.org/en/x", "http://A.Example.ORG/es/x?q", "https://example.org/en/17", "https://notexample.org/es/", "http://org/",
    "http://x.com/fr/1#t", "http://x.com/de/1", "http://x.com/en/1", "http://a.org", "http://a.org?x=/es/", "ftp://a/b://c.org/d",
    "no scheme.org/x", "", None, "://", "http://x.com\n/fr/1", "http://x.net/fr/" + "y" * 20_000, "http://É.org/ä",
]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), re.match(r"[^?#]*", rest[len(host) :])[0]


def ruling(host, path):
    fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return (best[1] + best[2], best[0]) if best else (None, None)


def test_hosts_paths_and_rules(spark):
    table = spark.createDataFrame([*enumerate(URLS), (3, URLS[3]), (None, None)], "page_id long, url string").selectExpr("*", "1 as score", "2 as host")
    got = judged(table).collect()
    assert len(got) == len(URLS) + 2
    for row in got:
        url = None if row.page_id is None else URLS[row.page_id]
        host, path = parts(url)
        rule, verdict = ruling(host, path)
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict in ("allow", "block") and (verdict is None or row.verdict == verdict)
    assert judged(table.limit(0)).count() == 0


def test_model_ratios(spark):
    known = [("good.test/a", "allow", 3), ("good.test/bb", "allow", 1), ("bad.test/cc", "block", 2), ("other", None, 5)]
    table = spark.createDataFrame(known, "url string, ruling string, uses long")
    counts = {side: defaultdict(Counter) for side in ("allow", "block")}
    for url, of, uses in known:
        padded = "\x02\x02\x02" + url + "\x03"
        for i in range(3, len(padded)):
            for n in range(4):
                for side, seen in counts.items():
                    seen[padded[i - n : i]][padded[i]] += uses * (of == side)

    def chance(side, context, c):
        seen = counts[side][context]
        less = chance(side, context[1:], c) if context else 1 / 65536
        kinds = sum(v > 0 for v in seen.values())
        return (seen[c] + kinds * less) / (seen.total() + kinds) if seen.total() else less

    for run, ratio in model_ratios(table).collect():
        want = math.log(chance("allow", run[:3], run[3]) / chance("block", run[:3], run[3]))
        assert abs(ratio - want) < 1e-9, run


def test_unruled_urls_follow_the_known_ones(spark):
    urls = [f"http://site{i}.org/recipes/{i}" for i in range(50)] + [f"http://casino{i}.com/de/win{i}" for i in range(50)]
    urls += ["http://site7.net/recipes/99", "http://casino7.net/win99"]
    got = {r.page_id: r.verdict for r in judged(spark.createDataFrame([*enumerate(urls)], "page_id long, url string")).collect()}
    assert got[100] == "allow" and got[101] == "block"
