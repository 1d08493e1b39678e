"""Normalized names, URLs and identity keys for the companies on a roster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiretrace.functions.text import strip
from hiretrace.rules import DiscoveryStrategy


def name_key(company: Column | str = "company") -> Column:
    """Return the trimmed, lowercased company name."""
    return F.lower(strip(company))


def site_stripped(website: Column | str = "website") -> Column:
    """Trim the website and prepend 'https://' unless it starts with 'http'."""
    stripped = strip(website)
    return F.when(stripped != "", F.regexp_replace(stripped, "^(?!http)", "https://"))


def site_tested(website: str = "website") -> Column:
    """Return the raw website if it starts with 'http'; otherwise trim it and prepend 'https://'.

    The prefix is checked before trimming, so a full URL with leading whitespace gets a second
    scheme. ``roster_validation`` reports the affected rows.
    """
    raw, stripped = F.col(website), strip(website)
    return F.when(raw.startswith("http"), raw).when(
        stripped != "", F.concat(F.lit("https://"), stripped)
    )


def start_url(strategy: DiscoveryStrategy) -> Column:
    """Return the start URL for a discovery strategy, or null if the website is blank."""
    return site_tested() if strategy.start == "site_tested" else site_stripped()


def site_key(website: Column | str = "website") -> Column:
    """Build a lowercase site key without the scheme, 'www.', query, fragment or trailing slashes.

    Returns null for values without a dot, such as 'N/A'.
    """
    host_and_path = F.regexp_extract(
        F.lower(strip(website)), r"^(?:https?://)?(?:www\.)?([^?#]*)", 1
    )
    return F.regexp_substr(host_and_path, F.lit(r"(?s)^(?=[^.]*+\.).*[^/]"))


def network_slug(site: Column | str) -> Column:
    """Derive a company's expected slug on the professional network from its site URL."""
    authority = F.regexp_extract(site, "://([^/?#]*)", 1)
    return F.substring_index(F.replace(authority, F.lit("www.")), ".", 1)


def company_profile_url_prefix(base_url: str) -> str:
    """Return the URL prefix of company profiles on the professional network at ``base_url``."""
    return f"{base_url.rstrip('/').lower()}/company/"


def network_url(slug: Column | str, base_url: str) -> Column:
    """Build the URL of a company's jobs page on the professional network at ``base_url``."""
    return F.concat(F.lit(company_profile_url_prefix(base_url)), slug, F.lit("/jobs/"))
