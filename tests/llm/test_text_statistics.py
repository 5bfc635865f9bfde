"""Repeated words, source divergence and line quality against plain Python. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from martwright.llm import divergence, jobs, line_quality, periodic

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(words):
    """All runs by trying every period at every place."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.add((start, length, period))
            start = end + 1
    shorter = lambda run: any(s <= run[0] and s + n >= run[0] + run[1] and run[2] % p == 0 and p < run[2] for s, n, p in found)
    return sorted((run for run in found if not shorter(run)), key=lambda run: (run[0], run[2]))


def _repetitive(rng):
    words = []
    while len(words) < rng.choice((0, 5, 12, 40, 90)):
        unit = [rng.choice(("a", "b", "A", "ć")) for _ in range(rng.randint(1, 6))]
        words += unit * rng.choice((1, 2, 4, 5, 7))
        words = words[: len(words) - rng.randint(0, 2)]
    return words


def test_runs_equal_trying_every_period(documents, monkeypatch):
    rng = random.Random(1)
    texts = ["\t".join(_repetitive(rng)) for _ in range(400)] + [None, "", "  \n", "a " * 6, "a " * 5]
    found = {r.doc_id: r for r in periodic.collapse_runs(documents([*enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = _runs(words)
        assert [tuple(r) for r in found[i].runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_long_repeats_and_repeated_rows(documents):
    long = " ".join(f"w{i % 3000}" for i in range(30_000))
    rows = [(1, long), (1, long), (2, "x y"), (None, "z " * 9)]
    found = sorted(jobs.repeated_word_runs(documents(rows)).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found] == [
        (1, 0, 9, 1, 9000), (1, 0, 30_000, 3000, 10_000), (1, 0, 30_000, 3000, 10_000), (0, None, None, None, None),
    ]
    assert jobs.repeated_word_runs(documents([])).count() == 0


def _line_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_line_counts_equal_plain_python(documents):
    rng = random.Random(2)
    texts = [" ".join(_repetitive(rng)) for _ in range(200)]
    texts += [None, "", " \r\n\x0b", "a b\n\na b\n a b", "# <b>𝄞 é</b> | x", "one " * 20_000]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in line_quality.judge(documents([*enumerate(texts)])).collect():
        assert tuple(row[n] for n in names) == _line_counts(row.text), row.text


PROSE = "\n".join(
    (
        "The hunter walked along the river until an old bridge came into view.",
        "Nobody in our school could say why its roof had been painted green, or when.",
        "After two weeks at sea, every sailor longs for bread that was baked this morning.",
    )
)
MENU = "Home | News | Sport | Weather | Contact"


def test_bad_lines_go_and_documents_of_them_are_rejected(corpus_session):
    texts = {
        1: f"{MENU}\n{PROSE}\nAll rights reserved.",
        2: "\n".join(MENU.replace(" |", f"{i} |") for i in range(9)),
        3: "Too short.",
        4: PROSE.upper(),
        5: "We wrote about the privacy policy of the new library at length, because readers had asked what is kept, "
        "for how long, who may read it, and how to have it removed again when they leave the town for good.",
        6: PROSE.replace("\n", " \r\n"),
    }
    rows = corpus_session.createDataFrame([(i, t, "old", 7) for i, t in texts.items()], "doc_id long, text string, kept string, other long")
    found = {r.doc_id: r for r in line_quality.judge(rows).collect()}
    assert {i for i, r in found.items() if r.kept} == {1, 5, 6}
    assert found[1].clean_text == PROSE and found[1].other == 7
    assert found[3].base_failed and not found[2].base_failed


def _share(count, total, vocabulary):
    return 1 + 10**9 * (count + 5) // (total + 5 * vocabulary)


def _audit(rows):
    """Distances and own terms, one pair and term at a time."""
    counts, present, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        present[lang].update(set(terms))
        sources[lang].add(source)
    for lang, names in sources.items():
        kept = [t for t, n in present[lang].items() if n >= 30]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in names}
        shares = {s: [_share(counts[lang, s][t], total[s], len(kept)) for t in kept] for s in names}
        whole = [_share(sum(counts[lang, s][t] for s in names), sum(total.values()), len(kept)) for t in kept]
        for s in names:
            pairs = [(-sum(abs(a - b) for a, b in zip(shares[s], shares[o])), o) for o in names if o != s]
            own = [(w - p, t) for t, p, w in zip(kept, shares[s], whole) if counts[lang, s][t] and p > w]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:50])):
                yield from ((lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("columns, entries", [(1 << 11, 1 << 15), (8, 40)])
def test_divergence_equals_pricing_each_term(corpus_session, monkeypatch, columns, entries):
    monkeypatch.setattr(divergence, "COLUMNS", columns)
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", entries)
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Ab", "če", "x") for b in "abcdefghijklmnop"]
    rows = []
    for i in range(420):
        source = rng.choice(("s1", "s2", "s3", "S3", None))
        words = rng.choices(vocabulary[: 20 + 7 * len(source or "")], k=rng.randint(0, 30))
        rows.append((rng.choice((" ", "-", "1")).join(words) or None, rng.choice(("en", "en", None)), source))
    rows += [("few words", "xx", "s1"), ("few words", "xx", "s2"), (None, "yy", "s1"), ("ab", "en", "empty")] + rows[:20]
    table = corpus_session.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term long")
    assert Counter(map(tuple, divergence.audit(table).collect())) == Counter(_audit(rows))


def test_divergence_of_an_empty_table(corpus_session):
    assert divergence.audit(corpus_session.createDataFrame([], "text string, lang string, source string")).count() == 0
