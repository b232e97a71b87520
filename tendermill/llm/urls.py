"""Column expressions for parsing URLs and finding a page's aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendermill.llm.rows import ascii_lower

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"utm_\w+|gclid|fbclid|msclkid|mc_cid|mc_eid"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and the next `/`, `?` or `#`. Empty if absent."""
    return ascii_lower(_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if absent."""
    return _part(url, 2)


def normalise_url(url: Column) -> Column:
    """Strip the scheme and fragment, returning `://host/path?query`, or null if the URL has no host."""
    return F.when(
        extract_host(url) != "",
        F.concat(F.lit("://"), extract_host(url), path(url), _part(url, 3)),
    )


def canonicalise_url(url: Column) -> Column:
    """Return the normalised URL that sites typically redirect to.

    Strips a leading `www.` or `m.`, port 80 or 443, an index file, a trailing slash and tracking parameters.
    """
    canonical_host = F.regexp_replace(
        extract_host(url), r"^(?:www|m)\.(?=.+\..)|:(?:80|443)\z", ""
    )
    canonical_path = F.regexp_replace(path(url), r"/(?:index\.(?:html?|php))?\z", "")
    query_without_tracking = F.regexp_replace(
        _part(url, 3), rf"(?<=[?&])(?:{TRACKING_PARAMETERS})=[^&]*&?", ""
    )
    query = F.regexp_replace(query_without_tracking, r"[?&]\z", "")
    return F.when(
        extract_host(url) != "",
        F.concat(F.lit("://"), canonical_host, _path_or_root(canonical_path), query),
    )


def extract_redirect_targets(html: Column) -> Column:
    """Extract target URLs from canonical links and meta refresh tags, ignoring comments and scripts."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("<link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("<meta%") & (
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
            1,
        )
        reference = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return F.replace(F.trim(reference), F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(
        F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, ""),
        F.lit(r"(?i)<(?:link|meta)\s[^<>]*>"),
        0,
    )
    targets = F.filter(
        F.transform(tags, extract_target), lambda reference: reference != ""
    )
    return F.when(html.rlike("(?i)canonical|refresh"), targets)


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve `reference` against `base_url` and normalise the result. Return null for non-HTTP(S) references."""
    reference_path = F.regexp_extract(reference, r"^[^?#]*", 0)
    reference_query = F.regexp_extract(reference, r"^[^?#]*([^#]*)", 1)
    base_dir = _path_or_root(F.regexp_extract(path(base_url), r"(?s)^.*/", 0))
    absolute_path = F.when(reference_path.startswith("/"), reference_path).otherwise(
        F.concat(base_dir, reference_path)
    )
    path_and_query = (
        F.when(
            reference_path != "",
            F.concat(_remove_dot_segments(absolute_path), reference_query),
        )
        .when(reference_query != "", F.concat(path(base_url), reference_query))
        .otherwise(F.concat(path(base_url), _part(base_url, 3)))
    )
    return (
        F.when(reference.rlike("(?i)^https?://"), normalise_url(reference))
        .when(
            reference.startswith("//"), normalise_url(F.concat(F.lit(":"), reference))
        )
        .when(
            ~reference.rlike(r"^[A-Za-z][\w+.-]*:"),
            normalise_url(
                F.concat(F.lit("://"), extract_host(base_url), path_and_query)
            ),
        )
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _path_or_root(url_path: Column) -> Column:
    return F.when(url_path == "", "/").otherwise(url_path)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1
    )
    return F.regexp_replace(raw_value, "^[\"']", "")


def _remove_dot_segments(url_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_extract(acc, r"(?s)^(.*)/", 1)
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(url_path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
