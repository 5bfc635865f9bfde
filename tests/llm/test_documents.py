"""Near duplicates, benchmark passages, languages and personal data on small made-up documents."""

from __future__ import annotations

import itertools
import random
import re
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import batches, components, decontamination, language, pii, similarity, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def changed(rng: random.Random, text: list[str], n: int) -> list[str]:
    text = list(text)
    for _ in range(n):
        text[rng.randrange(len(text))] = rng.choice("xyz") * rng.randint(1, 9)
    return text


def shingles(text: str | None, width: int) -> frozenset:
    found = WORD.findall((text or "").translate(LOWER))
    if len(found) < width:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + width]) for i in range(len(found) - width + 1))


def brute_force_groups(rows, width: int, percent: int) -> dict:
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_sets_are_sent_one_by_one_to_be_compared(corpus_session):
    sets = "array<struct<id: long, members: binary>>"
    rows = [([(i, bytes(8 * i)) for i in (1, 2)], [(i, bytes(8 * i)) for i in (3, 4, 5)])] * 2
    sent = similarity._one_by_one(corpus_session.createDataFrame(rows, f"sets1 {sets}, sets2 {sets}").coalesce(1)).collect()
    assert [(r.block, r.id, len(r.members)) for r in sent] == [(int(i > 2), i, 8 * i) for i in (1, 2, 3, 4, 5)] * 2
    assert len({r.row for r in sent[:5]}) == len({r.row for r in sent[5:]}) == 1 and sent[0].row != sent[5].row


def test_release_forgets_what_is_held():
    built = []
    build = lambda x: built.append(x) or x
    batches.held(build, 1), batches.held(build, 1)
    batches.release()
    assert batches.held(build, 1) == 1 and built == [1, 1]


def test_word_hashes_follow_the_words():
    texts = [None, "", " \t\x0b", "A a\x0bÉ é\n", "x" * 3_000_000 + " y", "ba ab", "  \x1c"]
    hashes, starts = words.word_hashes(pa.array(texts))
    known: dict[str, int] = {}
    for i, text in enumerate(texts):
        expected = WORD.findall((text or "").translate(LOWER))
        own = hashes[starts[i] : starts[i + 1]]
        assert len(own) == len(expected)
        for word, value in zip(expected, own.tolist()):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_a_large_cluster_is_sent_once_for_the_small_ones_that_it_meets(corpus_session):
    block = lambda cluster, ids: (cluster, 0, [(i, b"") for i in ids], 10 * len(ids))
    blocks = [block(0, range(100, 160)), *(block(c, [c]) for c in range(1, 41))]
    grouped = corpus_session.createDataFrame(
        blocks, "cluster long, block int, sets array<struct<id: long, members: binary>>, weight long"
    )
    met = corpus_session.createDataFrame([(0, c) for c in range(1, 41)], "cluster1 long, cluster2 long")
    (row,) = similarity._block_pairs(grouped, met).collect()
    assert sorted(s.id for s in row.sets1) == list(range(1, 41))
    assert [s.id for s in row.sets2] == list(range(100, 160))


@pytest.mark.parametrize("percent,width", [(85, 4), (80, 5)])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, percent, width):
    # Small blocks and parts, so that groups are cut into several of them.
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(similarity, "DOCUMENTS_PER_PART", 100)
    rng = random.Random(11)
    common = sentence(rng, 30)
    texts = [" ".join(sentence(rng, rng.randint(1, 60)) + common) for _ in range(80)]
    for size, edits in ((90, 4), (20, 2), (3, 1)):
        base = sentence(rng, 90)
        texts += [" ".join(changed(rng, base, rng.randint(0, edits))) for _ in range(size)]
    texts += ["one", "ONE", "one two", "one two", "", " ", None, texts[0].upper(), "x " * 500, "x " * 900]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = similarity.near_duplicates(documents(rows), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_groups(rows, width, percent)


@pytest.mark.parametrize("percent,width", [(85, 4), (80, 5)])
def test_near_duplicates_of_every_pair_of_sizes(documents, percent, width):
    rng = random.Random(3)
    rows, expected = [], {}
    for a, b in itertools.combinations_with_replacement(range(1, 51), 2):
        shared = -(-percent * (a + b) // (100 + percent))
        if shared <= a:
            # As few common shingles as still link the two, and the rest at the ends.
            words = [str(rng.getrandbits(60)) for _ in range(a + b - shared + width - 1)]
            common, ends = words[: shared + width - 1], words[shared + width - 1 :]
            i = len(rows)
            rows += [(i, " ".join(common + ends[: a - shared])), (i + 1, " ".join(common + ends[a - shared :]))]
            expected |= {i: (a, i), i + 1: (b, i)}
    found = similarity.near_duplicates(documents(rows), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_near_duplicates_of_odd_tables(documents):
    found = similarity.near_duplicates(documents([(None, "a b"), (3, "a b"), (3, "a b"), (5, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 1, 0),
        (3, 1, 3),
        (3, 1, 3),
        (5, 1, 3),
    ]
    assert similarity.near_duplicates(documents([])).count() == 0


def test_a_longer_prefix_is_chosen_for_frequent_shingles():
    rare, frequent = np.ones(100), np.full(100, 1000.0)
    assert similarity.choose_prefix(rare, 10, 0.0) == 1
    assert similarity.choose_prefix(frequent, 10, 0.0) > 1


def test_components_of_a_long_path_and_a_star(corpus_session):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, None)]
    table = corpus_session.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in components.connected(table, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_benchmark_passages(corpus_session, documents):
    rng = random.Random(7)
    items = [" ".join(sentence(rng, n)) for n in (14, 40, 25)]
    around = lambda text: " ".join(sentence(rng, 30)) + " " + text + " " + " ".join(sentence(rng, 30))
    spread = items[1].split()
    for i in range(5, 40, 9):
        spread[i] = "other"
    rows = [
        (1, around(items[0])),
        (2, around(items[1].upper().replace(" ", "!! "))),
        (3, around(" ".join(spread))),
        (4, around(" ".join(items[2].split()[:8]))),  # too short a part
        (5, around("")),
        (6, items[0] + " " + around(items[2])),
        (7, None),
        (8, ""),
        (None, items[0]),
        (9, items[0].rsplit(" ", 1)[0]),
    ]
    benchmark = corpus_session.createDataFrame(
        [*enumerate(items), (8, "short item"), (9, None), (None, items[0])], "item_id long, text string"
    )
    found = {r.doc_id: r["items"] for r in decontamination.contaminated(documents(rows), benchmark).collect()}
    assert found == {1: [0], 2: [1], 3: [1], 6: [0, 2], 9: [0]}
    assert decontamination.contaminated(documents(rows), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_count_as_a_whole(corpus_session, documents):
    rng = random.Random(8)
    items = {n: sentence(rng, n) for n in (2, 5, 6, 12)}
    rows = []
    for n, item in items.items():
        rows.append((n, " ".join(["before", *item, "after"])))
        rows.append((100 + n, " ".join(item)))
        rows.append((200 + n, " ".join(["before", *item[:-1], "other", "after"])))
        rows.append((300 + n, " ".join(item[1:])))
    benchmark = corpus_session.createDataFrame(
        [(n, " ".join(item)) for n, item in items.items()], "item_id long, text string"
    )
    found = {r.doc_id: (r["items"], r.n_words) for r in decontamination.contaminated(documents(rows), benchmark).collect()}
    # Phrases of less than eight words are found in ordinary texts, so they must be the whole document.
    assert found == {12: ([12], 12)} | {100 + n: ([n], n) for n in items}


def test_masks_hit_every_passage_that_counts():
    # A longer passage can be cut into parts of these lengths, one of which agrees as well as the whole.
    for length in range(decontamination.PASSAGE_WORDS, 2 * decontamination.PASSAGE_WORDS):
        windows = [
            sum(1 << (start + place) for place in mask)
            for mask in decontamination.MASKS
            for start in range(length - mask[-1])
        ]
        for places in itertools.combinations(range(length), length // 5):
            replaced = sum(1 << place for place in places)
            assert any(not replaced & window for window in windows), (length, places)


def test_longest_overlap_equals_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(300):
        agree = rng.random(rng.integers(1, 30)) < 0.75
        spans = [
            b - a
            for a in range(len(agree))
            for b in range(a + 1, len(agree) + 1)
            if agree[b - 1] and agree[a:b].mean() >= 0.8 - 1e-9
        ]
        longest = max(spans, default=0)
        assert decontamination.longest_overlap(agree, 5, 0.8) == (longest if longest >= 5 else 0)


def test_languages(corpus_session):
    rng = random.Random(4)
    letters = {"aa": "abcdefg", "bb": "mnopqrs"}
    text = lambda lang, n: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    labelled = corpus_session.createDataFrame([*rows, (900, None, "aa"), (901, "abc", None)], "doc_id long, text string, lang string")
    model = language.train(labelled)
    asked = [(1, text("aa", 20)), (2, text("bb", 20)), (3, None), (4, "12 !?"), (5, ""), (6, "жжж"), (7, "ABCDE " * 5000)]
    found = language.identify(corpus_session.createDataFrame(asked, "doc_id long, text string"), model).collect()
    got = {r.doc_id: (r.lang_pred, round(r.score, 3)) for r in found}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, 7)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert got[1][1] > 0.9 and got[3][1] == 0.0 and got[6][1] == 0.5
    nothing = language.train(labelled.limit(0))
    assert language.identify(labelled.limit(1), nothing).first().lang_pred == "und"


# All personal data below is made up for the test.
PRIVATE = {
    "mail": "jane.doe7@mail3.example.com",
    "address": "126.40.69.100",
    "card": "4111 1111 1111 1234",
    "phone": "+1 (017) 555-7713",
    "identity": "123-45-6789",
    "token": "04dbebab91ab85687d33eeaaf9ac699e1188f962",
}


def test_personal_data_is_replaced_and_the_rest_stays(documents):
    rows = [(i, f"before {value}, after {value}") for i, value in enumerate(PRIVATE.values())]
    clean = ["In 2020, 1,234 of 5.678 people (v1.2.3) ran 12 34 km.", "", None, "a.b@ @c 1.2.3", "x" * 200_000]
    rows += [(100 + i, text) for i, text in enumerate(clean)] + [(50, " ".join(PRIVATE.values()))]
    found = {r.doc_id: (r.text, r.n_entities) for r in pii.replace_personal_data(documents(rows), "key").collect()}
    assert [found[100 + i] for i in range(len(clean))] == [(text, 0) for text in clean]
    new = []
    for i, value in enumerate(PRIVATE.values()):
        match = re.fullmatch(r"before (.+), after (.+)", found[i][0])
        assert match[1] == match[2] != value and found[i][1] == 2
        new.append(match[1])
    assert found[50] == (" ".join(new), len(PRIVATE))
    shape = lambda text: re.sub(r"[a-z]", "a", re.sub(r"\d", "0", text))
    for old, made in zip(list(PRIVATE.values())[2:5], new[2:5]):
        assert shape(old) == shape(made)
    again = {r.doc_id: r.text for r in pii.replace_personal_data(documents(rows), "key").collect()}
    other = {r.doc_id: r.text for r in pii.replace_personal_data(documents(rows), "another").collect()}
    assert again[50] == found[50][0] != other[50]
    assert pii.replace_personal_data(documents([]), "key").count() == 0


# Made up for the test, like all numbers here.
NUMBERS = """+14155550123 4155550123 (415)555-0123 (415)5550123 415-5550123 1-415-555-0123 +33_6_12_34_56_78
+49_30_12345678 +44_(0)20_7946_0958 +4930123456 06_12_34_56_78 030_12345678 3782-822463-10005 3782_822463_10005""".split()


def test_numbers_in_every_grouping(documents):
    numbers = [n.replace("_", " ") for n in NUMBERS]
    clean = ["at 1700000000 s, 415.5550123 m", "01.02.2020 12:30", "2020-01-02 10:30:00", "+5 to +12 %"]
    rows = [*enumerate(f"call {n}, or not" for n in numbers), *enumerate(clean, 100)]
    found = {r.doc_id: (r.text, r.n_entities) for r in pii.replace_personal_data(documents(rows), "key").collect()}
    assert [found[i] for i in range(100, 100 + len(clean))] == [(text, 0) for text in clean]
    for i, number in enumerate(numbers):
        made = re.fullmatch("call (.+), or not", found[i][0])[1]
        assert found[i][1] == 1 and made != number
        assert re.sub(r"\d", "0", made) == re.sub(r"\d", "0", number)
    assert found[0][0].startswith("call +1") and found[9][0].startswith("call +49")


def test_names_keep_title_gender_and_script(documents):
    texts = ["Mrs. Ada Byron met Herr Braun", "Госпожа Анна Петрова", "Mrs. Ada Byron left"]
    found = {r.doc_id: r.text for r in pii.replace_personal_data(documents(list(enumerate(texts))), "key").collect()}
    first = re.fullmatch(r"(Mrs\. (\w+) \w+) met Herr (\w+)", found[0])
    assert first[2] in pii.NAMES["latin", "female"] and first[3] != "Braun"
    assert found[2] == f"{first[1]} left"
    assert re.fullmatch(r"Госпожа (\w+) [А-я]+", found[1])[1] in pii.NAMES["cyrillic", "female"]


def test_surrogates_stay_distinct(corpus_session):
    # More numbers than a two-digit ending could keep apart by chance.
    values = [(f"Mr Smith{chr(97 + i % 26)}{chr(97 + i // 26)}",) for i in range(600)]
    found = pii.surrogates(corpus_session.createDataFrame(values, "value string"), "key").collect()
    assert len({r.surrogate for r in found}) == len(found) == 600
    assert not {r.surrogate for r in found} & {v for v, in values}


def test_all_spellings_of_an_entity_share_a_surrogate(documents):
    # Made up for the test.
    texts = [
        "Mrs. Ada Byron, Mrs. Byron's, Mrs BYRON, Mr. Byron, Miss Ada Lovelace",
        "+1 (415) 555-0123, 415-555-0123, +14155550123, 1-415-555-0123, 415-555-0124",
        "+49 30 12345678, 030 12345678, +44 (0)20 7946 0958, +44 20 7946 0958",
        "jane@mail.example.com, Jane@Mail.example.com, JANE@MAIL.EXAMPLE.COM, june@mail.example.com",
        "4111 1111 1111 1234, 4111111111111234",
    ]
    found = {r.doc_id: r.text.split(", ") for r in pii.replace_personal_data(documents([*enumerate(texts)]), "key").collect()}
    names = [n.split(" ") for n in found[0]]
    surname = names[0][2]
    assert names[1:4] == [["Mrs.", surname + "'s"], ["Mrs", surname.upper()], ["Mr.", surname]]
    assert names[4][1] == names[0][1] and names[4][2] != surname
    digits = lambda number: re.sub(r"\D", "", number)
    assert {digits(n)[-10:] for n in found[1][:4]} == {digits(found[1][1])} != {digits(found[1][4])}
    assert digits(found[2][0])[2:] == digits(found[2][1])[1:] and digits(found[2][2])[3:] == digits(found[2][3])[2:]
    assert found[3][0] == found[3][1] == found[3][2].lower() != found[3][3]
    assert digits(found[4][0]) == found[4][1]
    assert not {n for t in found.values() for n in t} & {n for t in texts for n in t.split(", ")}


def test_clean_numbers_and_identifiers_stay(documents):
    clean = [
        "2147483647 is the largest", "a town of 10 000 000 people", "it cost 12.345.678 in all", "ISBN 9780306406157",
        "at 1700000000000 ms", "def convert_utf8_to_latin1_string(x)",
    ]
    found = {r.doc_id: (r.text, r.n_entities) for r in pii.replace_personal_data(documents([*enumerate(clean)]), "key").collect()}
    assert [found[i] for i in range(len(clean))] == [(text, 0) for text in clean]


def test_signs_that_are_no_letters_have_no_language(corpus_session, documents):
    labelled = corpus_session.createDataFrame([(1, "one two one two", "en"), (2, "un deux un deux", "fr")], "doc_id long, text string, lang string")
    texts = ["½ ² ① Ⅷ", None, "", "one"]
    found = {r.doc_id: r.lang_pred for r in language.identify(documents([*enumerate(texts)]), language.train(labelled)).collect()}
    assert [found[i] for i in range(4)] == ["und", "und", "und", "en"]


def test_learning_languages_makes_no_objects_for_each_word(corpus_session):
    # Made-up words, 20 in each document and all of them twice.
    word = f"translate(conv(cast({36**5} + (id * 20 + i) * 379 as string), 10, 36), '0123456789', 'ghijklmnop')"
    labelled = corpus_session.range(1_000).selectExpr(
        "id as doc_id", f"repeat(concat_ws(' ', transform(sequence(0, 19), i -> {word})) || ' ', 2) as text", "'aa' as lang"
    )
    language.train(labelled.limit(10))
    tracemalloc.start()
    language.train(labelled)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20_000_000
