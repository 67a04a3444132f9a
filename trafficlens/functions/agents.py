"""What a user agent tells: client, type, operating system, readers, visitor; and referring domains.

A user agent is a list of products, ``name/version``, with comments in
parentheses. The client is named by what it says about itself:

- an automated client that poses as a browser names itself in one of the comments,
  after the word ``compatible``, however many browsers it lists besides;
- a browser lists the engine and the browsers it resembles along with itself, so
  the least common of its products is its own; if all are common, a product
  in a comment tells more;
- any other client starts with its name, in one or more plain words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions.text import blank_to_null, hash_id, null_to_blank

FLAGS = "(?iUd)"

# Products that browsers list for compatibility, the most telling first.
SHARED_PRODUCTS = ("Firefox", "Chrome", "Safari", "Gecko", "AppleWebKit", "Version", "Mobile", "Mozilla")
COMMENT = r"\(([^()]*)\)"
PRODUCT = r"(?<![^\s;,])(\p{L}[^\s/();,]*)/"
# What follows the word `compatible` in a comment, without its version.
COMPATIBLE = r"(?i)[(;]\s*compatible\s*;\s*(\p{L}[^;()/]*?)\s*(?:/|\sv?\d|[;)])"
# A product with its version as one part of a comment; `Build` names a device's software.
COMMENT_PRODUCT = r"[(;]\s*(?!Build/)(\p{L}[^\s/();,:]*)/\d"
# Engines whose only product names them instead of their browser.
ENGINES = {"Trident": "MSIE"}
UUID = r"^[0-9A-Fa-f-]{36}$"
PLAIN_WORD = r"^\p{L}[\p{L}\p{M}._%-]*$"
# Parts of words by which automated clients call themselves, and signs of a contact address.
AUTOMATED = r"(?i)bot\b|bot[^\p{L}]|crawler|spider|monitor|preview|https?://|[\w.]@\w"
FEED_READER = r"(?i)rss|\bfeed|\batom\b|\d subscriber"
# Operating systems, tested in this order as plain substrings, with the fragments each test needs.
OS_PATTERNS = (
    ("Android", FLAGS + r"Android", ("android",)),
    ("Windows", FLAGS + r"Windows", ("windows",)),
    ("iOS", FLAGS + r"iOS|iPhone|iPad|Mobile.*Safari", ("ios", "iphone", "ipad", "mobile")),
    ("macOS", FLAGS + r"macOS|Mac OS|Macintosh|Darwin", ("macos", "mac os", "macintosh", "darwin")),
    ("Linux", FLAGS + r"Linux|X11", ("linux", "x11")),
)
SUBSCRIBERS_PATTERN = FLAGS + r"(\d+) subscriber"
FEED_ID_PATTERN = r"(?i)\bfeed-?id\W(\w+)"


def _non_ascii(text: Column) -> Column:
    return text.rlike(r"[^\x00-\x7F]")


class Probe:
    """Cheap facts about one text, computed once and shared by the rules' pre-filters."""

    def __init__(self, lowered: Column, non_ascii: Column):
        self.lowered = lowered
        self.non_ascii = non_ascii

    @classmethod
    def of(cls, text: Column) -> "Probe":
        return cls(F.lower(text), _non_ascii(text))

    def may_contain(self, *fragments: str) -> Column:
        """False only when a case-insensitive pattern built on ``fragments`` cannot match.

        On ASCII text, Unicode case folding equals ASCII case folding, so a
        plain substring search on the lower-cased text decides it; text with
        other characters always goes on to the full pattern. The substring
        searches are far cheaper than a case-insensitive alternation tried at
        every position.
        """
        found = F.lit(False)
        for fragment in fragments:
            found = found | self.lowered.contains(fragment.lower())
        return self.non_ascii | found


def may_contain(text: Column, *fragments: str) -> Column:
    return Probe.of(text).may_contain(*fragments)


def dequote(ua: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    quoted = (F.length(ua) >= 2) & ua.startswith('"') & ua.endswith('"')
    return F.when(quoted, F.substring(ua, F.lit(2), F.length(ua) - 2)).otherwise(ua)


def _first(values: Column, test) -> Column:
    """The first value that passes, NULL if none does."""
    return F.get(F.filter(values, test), 0)


def _own_product(text: Column) -> Column:
    """The product that tells most: one that browsers don't share, one in a comment, or the most telling shared one."""
    products = F.regexp_extract_all(F.regexp_replace(text, COMMENT, " "), F.lit(PRODUCT), F.lit(1))
    shared = F.array(*map(F.lit, SHARED_PRODUCTS[:-1]))
    own = _first(products, lambda name: ~name.isin(*SHARED_PRODUCTS) & ~name.rlike(UUID))
    commented = blank_to_null(F.regexp_extract(text, COMMENT_PRODUCT, 1))
    for engine, browser in ENGINES.items():
        commented = F.when(commented == engine, browser).otherwise(commented)
    return F.coalesce(own, commented, _first(shared, lambda name: F.array_contains(products, name)))


def _leading_words(text: Column) -> Column:
    """The plain words that the text starts with, up to a version, a sign or a number."""
    words = F.split(F.regexp_replace(F.trim(text), r"[/(;,+].*$", ""), " +")
    ends = F.array_position(F.transform(words, lambda word: word.rlike(PLAIN_WORD)), F.lit(False))
    return F.array_join(F.when(ends == 0, words).otherwise(F.slice(words, 1, F.greatest(ends - 1, F.lit(0)).cast("int"))), " ")


def agent(user_agent: Column, unquoted: Column | None = None) -> Column:
    """Name of the client; NULL for an empty user agent or one that names none.

    ``unquoted`` may pass the user agent already stripped of its quotes.
    """
    text = dequote(user_agent) if unquoted is None else unquoted
    product = _own_product(text)
    return F.when(
        text.startswith("Mozilla/"), F.coalesce(blank_to_null(F.regexp_extract(text, COMPATIBLE, 1)), product)
    ).otherwise(F.coalesce(blank_to_null(_leading_words(text)), product))


def client_type(user_agent: Column, agent_name: Column) -> Column:
    """``feed``, ``browser`` or ``bot``.

    Feed readers speak of feeds or subscribers. Browsers start with ``Mozilla/``
    and neither call themselves automated nor leave a contact address. A client
    that names no product of its own is taken by these signs alone.
    """
    ua = null_to_blank(user_agent)
    automated = ua.rlike(AUTOMATED) | F.coalesce(agent_name.rlike(AUTOMATED), F.lit(False))
    return (
        F.when(ua.rlike(FEED_READER), F.lit("feed"))
        .when(ua.startswith("Mozilla/") & ~automated, F.lit("browser"))
        .otherwise(F.lit("bot"))
    )


def operating_system(user_agent: Column, probe: Probe | None = None) -> Column:
    """First operating system whose name fragments occur in the raw user agent; NULL otherwise."""
    ua = null_to_blank(user_agent)
    may_contain = (probe or Probe.of(ua)).may_contain
    expr = None
    for name, pattern, fragments in OS_PATTERNS:
        test = may_contain(*fragments) & ua.rlike(pattern)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def subscriber_count(user_agent: Column, probe: Probe | None = None) -> Column:
    """Readers a request stands for: the number before `` subscriber``; 1 when absent or beyond 64 bits."""
    ua = null_to_blank(user_agent)
    digits = F.when((probe or Probe.of(ua)).may_contain(" subscriber"), F.regexp_extract(ua, SUBSCRIBERS_PATTERN, 1))
    return F.coalesce(digits.try_cast("bigint"), F.lit(1).cast("bigint"))


def fingerprint(ip: Column, user_agent: Column, agent_name: Column) -> Column:
    """Visitor id for a request without a cookie.

    Feed aggregators poll from changing addresses, so they are told apart by
    name and by the feed id they state; if they only count subscribers, the name
    alone identifies them. Everyone else is an address with a user agent.
    """
    ua = null_to_blank(user_agent)
    feed = blank_to_null(F.regexp_extract(ua, FEED_ID_PATTERN, 1))
    counts_readers = feed.isNotNull() | ua.rlike(SUBSCRIBERS_PATTERN)
    aggregator = F.when(counts_readers, F.concat_ws("\n", F.lit("aggregator"), agent_name, feed))
    client = F.concat_ws("\n", F.lit("client"), null_to_blank(ip), ua)
    return hash_id(F.when(agent_name.isNotNull(), F.coalesce(aggregator, client)).otherwise(client))


# URL schemes whose hosts are case-insensitive and lower-cased by URL parsing.
WEB_SCHEMES = ("http", "https", "ws", "wss", "ftp")
# A port is empty or at most 65535.
PORT = r"0*(?:[0-5]?[0-9]{0,4}|6[0-4][0-9]{3}|65[0-4][0-9]{2}|655[0-2][0-9]|6553[0-5])"
URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\[\]]*)(?::" + PORT + r")?(?:[/?#].*)?$"
# Characters a host may not contain.
FORBIDDEN_HOST = r"[\x00-\x20#%/:<>?@\[\\\]^|\x7f]"


def referrer_domain(referrer: Column) -> Column:
    """Host of an absolute referrer URL, every leading ``www.`` removed.

    Userinfo and port are dropped; hosts of web schemes are lower-cased. NULL
    for relative, scheme-relative, hostless or unparseable referrers.
    """
    # As URL parsing does: drop tabs and newlines, trim controls and spaces at both ends.
    r = F.regexp_replace(F.regexp_replace(null_to_blank(referrer), "[\t\n\r]", ""), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    pattern = "(?s)" + URL_PATTERN
    scheme = F.lower(F.regexp_extract(r, pattern, 1))
    host = F.regexp_extract(r, pattern, 2)
    web = scheme.isin(*WEB_SCHEMES)
    named = F.when(web, F.lower(host)).otherwise(host)
    valid = r.rlike(pattern) & (host != "") & (host.startswith("[") | ~host.rlike(FORBIDDEN_HOST))
    return blank_to_null(F.when(valid, F.regexp_replace(named, r"^(?:www\.)+", "")))
