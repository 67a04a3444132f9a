"""Rules that turn one proxied HTTP request into the fields of a tracker event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions.text import blank_to_null

# Content-type prefixes of responses that count as views: pages, Atom and RSS feeds.
LOGGABLE_CONTENT_TYPES = ("text/html", "application/atom+xml", "application/rss+xml")
# Content-type prefixes that mark a view as a feed poll.
FEED_CONTENT_TYPES = ("application/atom+xml", "application/rss+xml")
# Name of the tracking cookie.
COOKIE_NAME = "stats_id"
# Path of the dashboard page.
DASHBOARD_PATH = "/stats"


def strip_port(c: Column) -> Column:
    """Remove a port: ``[a]:p`` gives ``a``; a value with exactly one colon keeps the part before it.

    Anything else (a bare IPv6 address, a forwarding chain, ``[a]``) is kept whole.
    """
    return (
        F.when(c.rlike(r"^\[[^\[\]]*\]:[^:]*$"), F.regexp_extract(c, r"^\[([^\[\]]*)\]", 1))
        .when(c.rlike(r"^[^:]*:[^:]*$"), F.regexp_extract(c, r"^([^:]*):", 1))
        .otherwise(c)
    )


def is_loggable(status: Column, content_type: Column) -> Column:
    """Status exactly 200 and an HTML, Atom or RSS content type, in any letter case."""
    ct = F.lower(content_type)
    starts = [ct.startswith(p) for p in LOGGABLE_CONTENT_TYPES]
    return F.coalesce((status == 200) & (starts[0] | starts[1] | starts[2]), F.lit(False))


def feed_type(content_type: Column) -> Column:
    """``feed`` for Atom and RSS content types, otherwise NULL."""
    ct = F.lower(content_type)
    return F.when(ct.startswith(FEED_CONTENT_TYPES[0]) | ct.startswith(FEED_CONTENT_TYPES[1]), F.lit("feed"))


def target_path(target: Column) -> Column:
    """The raw path: the request target before the first ``?``."""
    return F.regexp_extract(target, r"^([^?]*)", 1)


def target_query(target: Column) -> Column:
    """The raw query string after the first ``?``; empty when there is none."""
    return F.regexp_extract(target, r"(?s)^[^?]*\?(.*)\z", 1)


def decode_path(raw_path: Column) -> Column:
    """Percent-decode a path as UTF-8, keeping ``+``; an invalid escape leaves the text as is."""
    return F.coalesce(F.try_url_decode(F.replace(raw_path, F.lit("+"), F.lit("%2B"))), raw_path)


def dashboard_paths(path: str = DASHBOARD_PATH) -> list[str]:
    """The dashboard page and its icon; an empty setting excludes nothing."""
    if not path:
        return []
    return [path, path.rstrip("/") + "/favicon.ico"]


def is_dashboard(decoded_path: Column, path: str = DASHBOARD_PATH) -> Column:
    paths = dashboard_paths(path)
    if not paths:
        return F.lit(False)
    return F.coalesce(decoded_path.isin(*paths), F.lit(False))


def client_ip(forwarded_for: Column, remote_addr: Column) -> Column:
    """Forwarding header when non-empty, else the peer address; port removed, a chain kept whole."""
    return strip_port(F.coalesce(blank_to_null(forwarded_for), remote_addr))


def site_host(host_header: Column) -> Column:
    """Host header without port, lower-cased; NULL when empty."""
    return blank_to_null(F.lower(strip_port(host_header)))


def cookie_value(cookie_header: Column, name: str = COOKIE_NAME) -> Column:
    """Value of the first cookie called exactly ``name``; NULL when there is none.

    Pairs are split on ``;`` and surrounding spaces ignored.
    """
    pattern = r"(?:^|;)[ \t]*" + name + r"=([^;]*)"
    found = cookie_header.rlike(pattern)
    value = F.regexp_replace(F.regexp_extract(cookie_header, pattern, 1), r"[ \t]+$", "")
    return F.when(found, value)


def cookie_state(cookie_header: Column, issued_id: Column, name: str = COOKIE_NAME) -> Column:
    """Struct of (state, set_cookie, uniq, second_visit) for a request's tracking cookie.

    ``new`` when the cookie is absent or empty (the server offers ``issued_id``),
    ``second`` when its value starts with ``?`` (the visitor returned and
    confirms the cookie), otherwise ``known``.
    """
    v = cookie_value(cookie_header, name)
    is_new = v.isNull() | (v == "")
    is_second = ~is_new & v.startswith("?")
    state = F.when(is_new, "new").when(is_second, "second").otherwise("known")
    return F.struct(
        state.alias("state"),
        F.when(is_new, issued_id).alias("set_cookie"),
        F.when(is_new, F.lit(None).cast("string"))
        .when(is_second, F.substring(v, 2, 1 << 30))
        .otherwise(v)
        .alias("uniq"),
        is_second.alias("second_visit"),
    )
