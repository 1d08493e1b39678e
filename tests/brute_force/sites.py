"""Reference implementations of boilerplate removal, URL canonicalization and probe selection."""

from __future__ import annotations

from collections import Counter, defaultdict

from tests.brute_force.search import (
    TITLE_PLACES,
    discover_broad_listing,
    job_links,
    find_first_match,
    site_stripped,
)
from tests.brute_force.web import group_by, host, is_usable, latest, url_key


def page_own_texts(tables):
    pages_by_host = defaultdict(set)
    for key, _, page in tables.pages():
        if host(key) and page.text:
            pages_by_host[host(key)].add(tuple(page.root.pieces()))
    doc_freq = Counter(
        (h, text)
        for h, pages in pages_by_host.items()
        for p in pages
        for text in set(p)
    )
    for key, fetch, page in tables.pages():
        threshold, text_nodes = (
            max(2, 4 * len(pages_by_host[host(key)]) / 5),
            page.root.pieces(),
        )
        content = [text for text in text_nodes if doc_freq[host(key), text] < threshold]
        location = find_first_match(
            rf"(?<![^\W_])(?:{TITLE_PLACES})(?![^\W_])", " ".join(content), None
        )
        yield fetch.fetch_id, key, " ".join(content), len(text_nodes) - len(
            content
        ), location


def _split_url_params(url):
    base_url, _, query = url_key(url).partition("?")
    params = [(param.split("=")[0], param) for param in query.split("&") if param]
    fragment = url.partition("#")[2]
    return base_url, (*params, *([("#", fragment)] if fragment else []))


def _compare_bodies_by_param(tables):
    """Check, per host and parameter, whether URLs differing only in it have the same body.

    Each group of such URLs contributes one boolean.
    """
    fetches = group_by(
        filter(is_usable, tables.fetches), lambda fetch: _split_url_params(fetch.url)
    )
    body_matches = {}
    for hostname, urls in group_by(fetches, lambda url: host(url[0])).items():
        for name in {name for _, params in urls for name, _ in params if hostname}:
            groups = group_by(
                urls, lambda u: (u[0], *(p for p in u[1] if p[0] != name))
            )
            body_sets = (
                {latest(fetches[u]).html for u in group}
                for group in groups.values()
                if group[1:]
            )
            body_matches[hostname, name] = [len(bodies) == 1 for bodies in body_sets]
    return body_matches


def merged_posting_addresses(tables):
    def should_keep_param(url, name):
        matches = body_matches.get((host(url), name))
        return sum(matches) / len(matches) < 0.95 if matches else name != "#"

    body_matches = _compare_bodies_by_param(tables)
    canonical_urls = {}
    for url, _ in (
        link for key, _, page in tables.pages() for link in job_links(page.links, key)
    ):
        base_url, params = _split_url_params(url)
        retained_params = [
            (name, param) for name, param in params if should_keep_param(url, name)
        ]
        query = "&".join(param for name, param in retained_params if name != "#")
        fragment = "".join(
            f"#{param}" for name, param in retained_params if name == "#"
        )
        canonical_urls[url] = base_url + (query and f"?{query}") + fragment
    group_sizes = Counter(canonical_urls.values())
    return [
        (url, canonical, group_sizes[canonical])
        for url, canonical in canonical_urls.items()
    ]


def probe_path_selection(tables):
    home_urls = [
        site for site in map(site_stripped, tables.roster) if tables.page(site)
    ]
    hosts = set(map(host, home_urls)) - {None}
    hosts_by_path = defaultdict(set)
    careers_keys = {
        url_key(discover_broad_listing(tables, site).careers_url) for site in home_urls
    }
    for key, _, page in tables.pages():
        job_keys = {url_key(url) for url, _ in job_links(page.links, key)}
        if host(key) in hosts and (key in careers_keys or len(job_keys) > 1):
            hosts_by_path["/" + key.split("/", 3)[3]].add(host(key))
    paths, covered = (
        sorted(path for path in hosts_by_path if path != "/" and "?" not in path),
        set(),
    )
    for pick_no in range(1, 11):
        path = max(paths, key=lambda path: len(hosts_by_path[path] - covered))
        if gain := len(hosts_by_path[path] - covered):
            covered |= hosts_by_path[path]
            yield pick_no, path, len(hosts_by_path[path]), gain, len(covered), len(
                covered
            ) / len(hosts)
