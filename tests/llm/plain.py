"""Plain single-process versions of the corpus jobs, to compare their results with."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS_AND_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def repeated_passages(docs, size=20):
    """(doc_id, n_words, n_removed, kept_sha256) for documents given in ascending order of distinct ids."""
    seen, out = set(), []
    for doc_id, text in docs:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        out.append((doc_id, len(words), sum(gone), sha(" ".join(kept))))
    return out


def _luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
}


def personal_data(text):
    """(kind, start, end) of each certain match, by kind and start."""
    found = []
    for kind, (pattern, holds) in PERSONAL.items():
        for m in re.finditer(pattern, text or ""):
            if holds(m[0], re.sub("[^0-9]", "", m[0])):
                found.append((kind, m.start(), m.end()))
    return found


def leaks(docs, items, size=10):
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = LETTERS_AND_DIGITS.findall((text or "").translate(LOWER))
        length = min(size, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            windows[tuple(words[i : i + length])].add(item_id)
    lengths, out = {len(w) for w in windows}, []
    for doc_id, text in docs:
        words = LETTERS_AND_DIGITS.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                ids = windows.get(tuple(words[i : i + length]))
                if ids:
                    found |= ids
                    hit.update(range(i, i + length))
        out.append((doc_id, len(words), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit)))
    return out


def near_copies(docs, percent=85, size=4):
    """(doc_id, n_shingles, component_id), comparing all pairs that share a shingle."""
    sets, holders = {}, defaultdict(list)
    for doc_id, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
        for s in sets[doc_id]:
            holders[s].append(doc_id)
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    shared = Counter((a, b) for ids in holders.values() for i, a in enumerate(ids) for b in ids[i + 1 :])
    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return [(d, len(s), find(d)) for d, s in sets.items()]


def quality_counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n


PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def named_licenses(text):
    """(n_words, places, first word, last word, labels)."""
    words = LETTERS_AND_DIGITS.findall((text or "").translate(LOWER))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def little_endian(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc(ids):
    return zlib.crc32(little_endian(ids))


def repeated_bytes(docs, size=50):
    """(doc_id, n_bytes, n_removed, n_spans, kept) for documents with distinct ids."""
    first, out = {}, []
    data = [(i, (t or "").encode()) for i, t in docs]
    for i, b in data:
        for k in range(len(b) - size + 1):
            first[b[k : k + size]] = min(i, first.get(b[k : k + size], i))
    for i, b in data:
        gone = [False] * len(b)
        for k in range(len(b) - size + 1):
            if first[b[k : k + size]] < i:
                gone[k : k + size] = [True] * size
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    return out


def collocations(docs, at_least, percent=80, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) for (lang, text) rows."""
    counts, out = defaultdict(Counter), []
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        inside = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= percent * f[p[i : i + k]]}
        rows = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return out
