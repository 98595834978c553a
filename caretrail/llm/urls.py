"""Column expressions for parsing and normalizing URLs and extracting alias links from HTML."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source and do not affect the page content.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?`, `#` or the end; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?`, `#` or the end of the URL."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment. Return null if the URL has no host."""
    host = F.nullif(F.regexp_replace(url_host(url), ":(80|443)$", ""), F.lit(""))
    params = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(F.array_join(params, "&"), "^(?=.)", "?")
    return F.concat(host, F.regexp_replace(url_path(url), "^$", "/"), query)


def strip_redirect_variants(normalized_url: Column) -> Column:
    """Strip the URL parts that sites commonly redirect: `www.`, `m.`, an index file or a trailing slash."""
    without_prefix = F.regexp_replace(normalized_url, r"^(www|m)\.(?=[^/]*\.)", "")
    return F.regexp_replace(
        without_prefix, r"^([^/]*/[^?]*?)(/?(?<=/)index\.html?|/)(?=\?|$)", "$1"
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against `base` to an absolute URL (RFC 3986, section 5.2)."""
    scheme, origin = (
        F.regexp_extract(base, "^(([^:]*:)//[^/?#]*)", group) for group in (2, 1)
    )
    path, query_and_fragment = (
        F.regexp_extract(reference, "(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.concat(F.regexp_replace(url_path(base), "/[^/]*$", ""), F.lit("/"))
    full_path = F.when(path.startswith("/"), path).otherwise(F.concat(base_dir, path))
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, reference))
        .when(reference.startswith("?"), F.concat(origin, url_path(base), reference))
        .when(path == "", F.concat(F.substring_index(base, "#", 1), reference))
        .otherwise(
            F.concat(origin, _remove_dot_segments(full_path), query_and_fragment)
        )
    )


def _extract_alias_reference(tag: Column) -> Column:
    """Extract the target of a canonical link or meta refresh tag; empty for any other tag."""
    href = F.regexp_extract(tag, r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)""", 1)
    refresh_url = F.regexp_extract(
        tag, r"""(?i)\scontent\s*=[^;,>]*[;,]\s*url\s*=\s*["']?([^"'\s>]*)""", 1
    )
    reference = (
        F.when(
            tag.rlike(r"""(?is)^<link.*\srel\s*=\s*["']?\s*canonical["'\s/>]"""), href
        )
        .when(
            tag.rlike(r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh\b"""),
            refresh_url,
        )
        .otherwise("")
    )
    return F.replace(reference, F.lit("&amp;"), F.lit("&"))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return a `(url, target)` row for every canonical link and meta refresh in each page's `html`.

    Tags inside comments and scripts are ignored.
    """
    tag_pattern = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*>))"
    tags = F.array_remove(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(tag_pattern)), ""
    )
    references = F.array_remove(
        F.transform(
            tags, lambda tag: _extract_alias_reference(F.concat(F.lit("<"), tag))
        ),
        "",
    )
    links = pages.select(
        F.col("url").cast("string"), F.explode(references).alias("reference")
    )
    return links.select(
        "url", resolve_url(F.col("url"), F.col("reference")).alias("target")
    )
