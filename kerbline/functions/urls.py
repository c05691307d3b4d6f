"""URL expressions for site roots, link resolution and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Captures four URL components: scheme, authority, path, and query with fragment (RFC 3986).
_LINK_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(.*)"


def site_root(url: str) -> Column:
    """Return the URL up to the slash after its host, or null if it is not HTTP or HTTPS."""
    return expr(f"nullif(regexp_extract({url}, '^https?://[^/]*', 0), '')")


def resolve(root_url: str, href: str) -> Column:
    """Resolve a link against the site root to an absolute URL, following RFC 3986."""
    scheme, authority, path, query_and_fragment = (
        f"regexp_extract({href}, r'{_LINK_PARTS}', {group})" for group in (1, 2, 3, 4)
    )
    origin = (
        f"CASE WHEN {scheme} <> '' THEN {scheme} || {authority}"
        f" WHEN {authority} <> '' THEN substring_index({root_url}, '//', 1) || {authority}"
        f" ELSE {root_url} END"
    )
    is_relative = f"{scheme} = '' AND NOT startswith({href}, '/')"
    merged_path = f"IF({is_relative}, '/', '') || {path}"
    return expr(
        f"concat({origin}, {_remove_dot_segments(merged_path)}, {query_and_fragment})"
    )


def _remove_dot_segments(path: str) -> str:
    # Treat a trailing dot segment as a directory; strip leading dot segments from rootless paths.
    normalized_path = rf"regexp_replace(regexp_replace({path}, r'/\.\.?\z', '$0/'), r'^(?:\.\.?(?:/|\z))++', '')"
    return (
        f"aggregate(regexp_extract_all({normalized_path}, '/[^/]*|[^/]+', 0), '', (kept, segment) ->"
        r" CASE segment WHEN '/.' THEN kept WHEN '/..' THEN regexp_replace(kept, r'/?[^/]*+\z', '')"
        " ELSE kept || segment END)"
    )


def file_name(href: str) -> Column:
    """Extract the text after the link's last slash and percent-decode it once as UTF-8.

    Plus signs and malformed escapes are preserved; invalid bytes become U+FFFD.
    """
    name = f"substring_index({href}, '/', -1)"
    escaped = rf"replace(regexp_replace({name}, r'%(?!\p{{XDigit}}{{2}})', '%25'), '+', '%2B')"
    # Java emits one U+FFFD for an encoded surrogate, whereas Unicode recommends one per byte.
    return expr(f"url_decode(regexp_replace({escaped}, '(?i)%ED(?=%[AB])', '%FF'))")
