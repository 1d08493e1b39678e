"""Reference implementations of the corpus operators that share no code with the library."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import xxhash

ROLES = ("user", "assistant")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text, shingle_size=3):
    tokens = words(lower(text))
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in columns), 2
    )


def find_connected_components(fingerprints, max_distance=2):
    """Map each id in an id-to-fingerprint mapping to the lowest id in its connected component."""
    labels = {}
    for root in sorted(fingerprints):
        queue = [] if root in labels else [root]
        labels.setdefault(root, root)
        for node in queue:
            for other, value in fingerprints.items():
                if (
                    other not in labels
                    and (value ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    labels[other] = root
                    queue.append(other)
    return labels


def statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def targets(sizes, weights, budget_factor=1.5, epochs=2):
    result, budget, uncapped = {}, budget_factor * sum(sizes.values()), set(sizes)
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        shares = {
            source: budget * weights[source] / total_weight for source in uncapped
        }
        capped = {
            source for source in uncapped if shares[source] > epochs * sizes[source]
        }
        if not capped:
            return result | shares
        result |= {source: epochs * sizes[source] for source in capped}
        budget -= sum(result[source] for source in capped)
        uncapped -= capped
    return result


def compute_unigram_scores(training_texts, texts):
    """Yield each text's token count, in-vocabulary count and add-one smoothed log probability."""
    counts = Counter(
        token for text in training_texts for token in [*words(lower(text)), None]
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        freqs = [counts[token] for token in [*words(lower(text)), None]]
        yield len(freqs), sum(c > 0 for c in freqs), sum(
            math.log10((c + 1) / total) for c in freqs
        )


def remove_repeated_spans(docs, length=50):
    """Yield the retained bytes and removed byte ranges for each ``(doc_id, text)``."""
    ranked = [
        (math.inf if key is None else key, (text or "").encode()) for key, text in docs
    ]
    min_ranks = {}
    for rank, data in sorted(ranked):
        for offset in range(len(data) - length + 1):
            min_ranks.setdefault(data[offset : offset + length], rank)
    for rank, data in ranked:
        mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if min_ranks[data[offset : offset + length]] < rank:
                mask[offset : offset + length] = b"\1" * length
        retained_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        yield retained_bytes, [run.span() for run in re.finditer(b"\1+", mask)]


def contamination(texts, items, window=10, slop=0):
    """Yield the word count, contaminated word count and sorted matching item ids of each text."""
    by_first_word = defaultdict(set)
    for item_id, text in items:
        tokens = terms(text)
        for i in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            item_key = "" if item_id is None else str(item_id)
            by_first_word[tokens[i]].add((item_key, tuple(tokens[i : i + window])))
    for text in texts:
        tokens = terms(text)
        hit_positions = set()
        hit_items = set()
        for start, word in enumerate(tokens):
            for item_key, phrase in by_first_word.get(word, ()):
                matched = 0
                for i, token in enumerate(tokens[start : start + len(phrase) + slop]):
                    matched += token == phrase[matched]
                    if matched == len(phrase):
                        hit_positions.update(range(start, start + i + 1))
                        hit_items.add(item_key)
                    if matched == len(phrase) or i + 1 - matched > slop:
                        break
        yield len(tokens), len(hit_positions), sorted(hit_items)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_min_cost_edits(rows, rerole=2, delete=3, insert=2, truncated=1):
    """Return the cost, edit script and turns of the cheapest repair of ``(role, text, fault)`` rows.

    All edit scripts are considered, but only the cheapest for each sequence of role initials is
    extended.
    """

    def relax(states, initials, *candidate):
        if re.fullmatch("s?(ua)*u?", initials):
            states[initials] = min(states.get(initials, candidate), candidate)

    def expand_insertions(states):
        for initials, (cost, edits, turns) in states.items():
            for roles in (
                roles for n in range(4) for roles in product(ROLES, repeat=n)
            ):
                added = [(role, "") for role in roles]
                extended = initials + "".join(role[0] for role in roles)
                yield extended, cost + insert * len(roles), edits + "I" * len(
                    roles
                ), turns + added

    states = {"": (0, "", [])}
    for role, text, fault in rows:
        previous_states, states = states, {}
        for initials, cost, edits, turns in expand_insertions(previous_states):
            relax(states, initials, cost + delete, edits + "D", turns)
            if fault not in ("blank", "duplicate"):
                cost += truncated * (fault == "truncated")
                relax(
                    states,
                    initials + (role or "?")[0],
                    cost,
                    edits + "K",
                    [*turns, (role, text)],
                )
                for new_role in ROLES:
                    relax(
                        states,
                        initials + new_role[0],
                        cost + rerole,
                        edits + "R",
                        [*turns, (new_role, text)],
                    )
    return min(
        tuple(repair)
        for seq, *repair in expand_insertions(states)
        if re.fullmatch("(s?(ua)+)?", seq)
    )


def repair_conversation(rows, **costs):
    """Return the fault counts, repair cost, edit script and digest for one conversation.

    Each row is a ``(turn, role, text)`` tuple.
    """
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_nos = {row[1] for row in rows if row[0]}
    messages = [row[2:] for row in rows]
    faults = []
    for i, (role, text) in enumerate(messages):
        if not words(text):
            faults.append("blank")
        elif (role, text) in messages[:i]:
            faults.append("duplicate")
        else:
            faults.append(None if words(text)[-1][-1] in ".!?" else "truncated")
    cost, edits, turns = find_min_cost_edits(
        [(*row, f) for row, f in zip(messages, faults)], **costs
    )
    return (
        (
            min(max(turn_nos) - min(turn_nos) + 1 - len(turn_nos), 2**63 - 1)
            if turn_nos
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        cost,
        edits,
        sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )


def without_shared_lines(rows, min_documents=3, min_length=20):
    """Yield the id, line count, dropped line numbers and cleaned text per ``(doc_id, text)``."""

    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in docs:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None}, default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    for doc_id, lines in docs:
        drop_mask = [
            canonical_doc_ids.get(normalize(line), doc_id) != doc_id for line in lines
        ]
        clean_text = "\n".join(line for line, drop in zip(lines, drop_mask) if not drop)
        yield doc_id, len(lines), tuple(
            n for n, drop in enumerate(drop_mask) if drop
        ), clean_text


def rank_documents_bm25(rows, items, count=10, k1_tenths=8, b_percent=90):
    """Score every ``(doc_id, text)`` per item and yield the top ``(item_id, rank, doc_id, score)``."""
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    doc_freq = Counter(term for _, counts in docs for term in counts)
    num_docs = len(docs)
    total_length = sum(counts.total() for _, counts in docs)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id].update(terms(text))
    for item_id, query_terms in queries.items():
        scored = []
        for doc_id, counts in docs:
            norm = k1_tenths * (
                100 - b_percent + b_percent * counts.total() * num_docs // total_length
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
                )
                * (10**9 * counts[term] // (1000 * counts[term] + norm))
                for term in query_terms & counts.keys()
            )
            scored += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        top_k = sorted(scored, key=lambda entry: entry[:3])[:count]
        yield from (
            (item_id, rank, entry[3], -entry[0]) for rank, entry in enumerate(top_k, 1)
        )


def estimate_robust_covariance(
    points, min_scales, support_fraction, consistency_factor
):
    """Estimate one stratum's centre and scatter matrix with in-memory concentration steps."""
    q1, centre, q3 = np.percentile(points.round(2), (25, 50, 75), axis=0)
    ridge = np.diag(np.square(min_scales))
    log_det = math.inf
    scatter = np.diag(((q3 - q1) / 1.349) ** 2) + ridge
    while True:
        bins = np.floor(
            32 * np.log1p(compute_squared_mahalanobis(points, centre, scatter))
        )
        n_closer = (bins < bins[:, None]).sum(axis=1)
        n_tied = (bins == bins[:, None]).sum(axis=1)
        weights = np.clip((support_fraction * len(points) - n_closer) / n_tied, 0, 1)
        centre = np.average(points, axis=0, weights=weights)
        scatter = (
            consistency_factor
            * (weights * (points - centre).T)
            @ (points - centre)
            / weights.sum()
            + ridge
        )
        previous_log_det = log_det
        log_det = np.linalg.slogdet(scatter)[1]
        if log_det >= previous_log_det - 0.01:
            return centre, scatter


def compute_squared_mahalanobis(points, centre, scatter):
    return ((points - centre) @ np.linalg.inv(scatter) * (points - centre)).sum(axis=1)


def compute_quality_distances(rows):
    """Return the robust Mahalanobis distance of each ``(text, lang, source)``.

    All rows must already pass the fixed quality thresholds.
    """

    def extract_features(text):
        count, chars, symbols, repeated_lines, repeated_words = statistics(text)
        lines = sum(bool(words(line)) for line in text.split("\n"))
        capitals = sum(map(str.isupper, text))
        ratios = (
            symbols / chars,
            capitals / chars,
            repeated_lines / lines,
            repeated_words / count,
        )
        return math.log(count), math.log(chars / count), *np.arcsin(np.sqrt(ratios))

    points = np.array([extract_features(row[0]) for row in rows])
    blended = np.zeros(len(rows))
    min_scales = (0.5, 0.06, 0.035, 0.05, 0.2, 0.2)
    # 6.210757 is the 60th percentile of chi-squared with six degrees of freedom.
    half_chi2 = 6.210757 / 2
    consistency_factor = 0.6 / (
        1
        - math.exp(-half_chi2) * sum(half_chi2**n / math.factorial(n) for n in range(4))
    )
    for depth in range(3):
        for stratum in {row[1 : 1 + depth] for row in rows}:
            mask = np.array([row[1 : 1 + depth] == stratum for row in rows])
            estimate = estimate_robust_covariance(
                points[mask], min_scales, 0.6, consistency_factor
            )
            stratum_weight = mask.sum() ** 2 / (mask.sum() ** 2 + 20**2) if depth else 1
            blended[mask] += stratum_weight * (
                np.log1p(compute_squared_mahalanobis(points[mask], *estimate))
                - blended[mask]
            )
    return np.sqrt(np.expm1(blended))


def fit_markov_scorer(urls, order=6):
    """Fit a Witten-Bell model on ``urls`` and return a mean log probability scoring function."""

    def iter_ngrams(url):
        symbols = ["start"] * order + [*url.encode(), "end"]
        for i in range(order, len(symbols)):
            yield [tuple(symbols[i - length : i]) for length in range(order)], symbols[
                i
            ]

    def estimate_prob(contexts, symbol):
        prob = 1 / 257
        for counts in filter(None, map(transition_counts.get, contexts)):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        return prob

    transition_counts = defaultdict(Counter)
    for contexts, symbol in (ngram for url in urls for ngram in iter_ngrams(url)):
        for context in contexts:
            transition_counts[context][symbol] += 1
    return lambda url: np.mean(
        [math.log(estimate_prob(*ngram)) for ngram in iter_ngrams(url)]
    )


def build_shard_table(num_shards, size):
    """Build the Maglev slot-to-shard lookup table from each shard's full preference list."""
    preferences, table = [], [None] * size
    for shard in range(num_shards):
        digest = sha256(f"shard-{shard}".encode()).hexdigest()
        offset = int(digest[:16], 16)
        stride = int(digest[16:32], 16) % (size - 1) + 1
        preferences.append(
            ((offset % size + stride * np.arange(size)) % size).tolist()[::-1]
        )
    for i in range(size):
        while table[slot := preferences[i % num_shards].pop()] is not None:
            pass
        table[slot] = i % num_shards
    return table


def compute_training_positions(sizes, target, weights, epochs=2):
    """Return the training positions of each document, taking documents in the given order.

    The weight schedule is integrated numerically on a fine grid.
    """
    times = np.linspace(0, 1, 200_001)
    rates = np.interp(
        (times[1:] + times[:-1]) / 2, np.linspace(0, 1, len(weights)), weights
    )
    cumulative_target = np.append(0, np.cumsum(rates)) * target / rates.sum()
    consumed = 0
    positions = [[] for _ in sizes]
    for i, size in [*enumerate(sizes)] * epochs:
        if size and consumed + size / 2 < target:
            positions[i].append(
                np.interp(consumed + size / 2, cumulative_target, times)
            )
        consumed += size
    return positions
