"""Parse lowercased URLs.

Spark's built-in URL parser fails on a space or an unescaped percent sign, and a link with a null
host would be misclassified as relative. These expressions accept any text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from webstrata.functions.arrays import bind

_HOST_PREFIX = r"^(?:https?:)?//"
_HOST = rf"{_HOST_PREFIX}(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)"
_SCHEME = r"^[a-z][a-z0-9+.-]*+:"


def without_query(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def query_parts(url: Column) -> Column:
    """Split the query string on ``&`` without decoding it."""
    return F.split(F.regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1), "&")


def host(url: Column) -> Column:
    """Return the host of an HTTP(S) or scheme-relative URL without user info or port, otherwise an empty string."""
    return F.regexp_extract(url, _HOST, 1)


def is_same_site(host_name: Column, site: Column) -> Column:
    """Check whether a host is the site itself or one of its subdomains."""
    return (host_name == site) | host_name.endswith(F.concat(F.lit("."), site))


def is_internal(url: Column, site: Column) -> Column:
    """Apply the lenient internal link check: the URL starts with ``/`` or ``./``, or contains the site name."""
    return url.startswith("/") | url.startswith("./") | url.contains(site)


def same_site_path(url: Column, site: Column) -> Column:
    """Return the path of a relative or same-site URL, otherwise null. This is the strict internal link check."""

    def extract_path(base_url: Column) -> Column:
        path = F.regexp_replace(base_url, rf"{_HOST_PREFIX}[^/]*", "")
        same_site = is_same_site(host(base_url), site)
        return F.when(base_url.rlike(_HOST_PREFIX), F.when(same_site, path)).when(
            ~base_url.rlike(_SCHEME), base_url
        )

    return bind(without_query(F.trim(url)), extract_path)
