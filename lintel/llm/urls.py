"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased authority (between the first ``://`` and the path). Empty if absent."""
    return translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the raw path, excluding the query and fragment. Empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column, with_scheme: bool = True) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Returns null if there is no host.

    Lowercases the scheme and host, and strips user info, the default port and any trailing dot on the host. The path
    defaults to ``/`` and has its dot segments resolved. Percent escapes are decoded for unreserved characters and
    uppercased otherwise (RFC 3986, section 6). Query parameters are sorted, and tracking parameters and the fragment
    are dropped.
    """
    url = btrim(url, lit(" \t\r\n<>"))
    scheme = lower(substring_index(url, "://", 1))
    authority = substring_index(lower(_extract_url_part(url, 1)), "@", -1)
    host = regexp_replace(authority, r"\.?(:\d*)?\z", "")
    port = regexp_extract(authority, r":0*(\d+)\z", 1)
    default_ports = [f"{name}:{number}" for name, number in _DEFAULT_PORTS.items()]
    port = when((port != "") & ~concat_ws(":", scheme, port).isin(default_ports), port)

    params = split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&")
    query = array_join(
        sort_array(
            F.filter(
                params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM)
            )
        ),
        "&",
    )
    resource = concat_ws(
        "?",
        _remove_dot_segments(_normalize_percent_encoding(url_path(url))),
        nullif(query, lit("")),
    )
    prefix = concat(scheme, lit("://")) if with_scheme else lit("")
    return when(host != "", concat(prefix, concat_ws(":", host, port), resource))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _AFTER_SCHEME, group)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(chunk: Column) -> Column:
        hex_code = substring(chunk, 2, 2)
        rest = substr(chunk, lit(4))
        decoded = char(conv(hex_code, 16, 10).cast("int"))
        escape = when(decoded.rlike("[A-Za-z0-9._~-]"), decoded).otherwise(
            concat(lit("%"), upper(hex_code))
        )
        return when(chunk.rlike("^%[0-9A-Fa-f]{2}"), concat(escape, rest)).otherwise(
            chunk
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    terminated_path = regexp_replace(path, r"(\A|/\.\.?)\z", "$1/")
    return aggregate(
        regexp_extract_all(terminated_path, lit("/[^/]*"), 0), lit(""), resolve_segment
    )
