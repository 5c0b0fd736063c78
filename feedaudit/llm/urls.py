"""Column expressions for parsing URLs and extracting canonical and meta refresh links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|gclid|fbclid)(=|$)"

# Comments and scripts are matched only so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or ``""``."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path without query or fragment; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def address_of(url: Column) -> Column:
    """Normalize a URL to a key shared by its equivalent forms; null if it has no host.

    Strips the scheme, default port, fragment and tracking parameters.
    """
    host = F.nullif(F.regexp_replace(extract_host(url), r":(80|443)\z", ""), F.lit(""))
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: ~p.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.concat(F.lit("?"), F.nullif(F.array_join(parameters, "&"), F.lit("")))
    return F.concat(host, path, F.coalesce(query, F.lit("")))


def extract_alias_targets(url: Column, html: Column) -> Column:
    """Return the absolute target URLs of a page's canonical links and meta refreshes."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        reference = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            ),
        )
        return F.regexp_replace(F.btrim(reference, F.lit(" \t\n\r")), "&amp;", "&")

    references = F.transform(
        F.regexp_extract_all(html, F.lit(_HEAD_TAG_PATTERN), 1), extract_target
    )
    non_empty_references = F.filter(references, lambda reference: reference != "")
    return F.transform(
        non_empty_references, lambda reference: resolve_url(url, reference)
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL, following RFC 3986."""
    scheme = F.regexp_extract(base, r"^[^:]*:", 0)
    origin = F.concat(scheme, F.lit("//"), _extract_url_part(base, 1))
    path = F.regexp_extract(reference, r"^[^?#]*", 0)
    query_and_fragment = F.regexp_extract(reference, r"(?s)[?#].*", 0)
    base_dir = F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    full_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, F.lit("/"), path)
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, reference))
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .when(path == "", F.concat(F.substring_index(base, "#", 1), reference))
        .otherwise(
            F.concat(origin, _remove_dot_segments(full_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_extract(acc, r"(?s)^(.*)/", 1))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    padded_path = F.regexp_replace(path, r"/(\.\.?)\z", "/$1/")
    return F.aggregate(
        F.split(F.substr(padded_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))"""
    return F.concat(*(F.regexp_extract(tag, pattern, group) for group in (1, 2, 3)))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
