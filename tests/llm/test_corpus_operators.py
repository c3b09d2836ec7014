"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from fleetlife.llm import (
    bpe,
    components,
    decontaminate,
    fixity,
    language_model,
    line_dedup,
    main_text,
    perfect_hash,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
)
from fleetlife.llm.words import index_words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "z" * 150_000


def sentence(seed, size):
    draw = random.Random(seed)
    return " ".join(draw.choice(["sun", "sea", "tree", "bird", "stone", "wind", "rain", "hill", "lake", "road"]) + draw.choice("abcdefgh") for _ in range(size))


# Personal data ----------------------------------------------------------------


def luhn(digits):
    doubled = [int(d) * 2 if at % 2 else int(d) for at, d in enumerate(reversed(digits))]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern, holds in kinds for m in re.finditer(pattern, text) if holds(m))


def test_personal_data_matches_plain_search(texts):
    draw = random.Random(3)
    # Random strings and invented contact details.
    rows = ["".join(draw.choice("0123456789 .-+()@ab_%\n😀é") for _ in range(draw.randint(0, 80))) for _ in range(400)]
    rows += [None, "", LONG + " 1 2 3", "a@b.com_x@y.org 300.1.2.3.4 4111 1111 1111 1111", "+1 (555) 010-0199 x"]
    found = personal_data.find_personal_data(texts(rows)).select("doc_id", personal_data.span_list(personal_data.KINDS).alias("spans"))
    got = {row.doc_id: row.spans for row in found.collect()}
    assert got == {at + 1: plain_spans(text or "") for at, text in enumerate(rows)}


def test_credentials_are_told_from_other_long_words(texts):
    # Invented credentials among names of files and products.
    secret = 'set token = "%s" here'
    rows = [secret % hashlib.sha1(bytes([n])).hexdigest() for n in range(30)] + [f"the file report_of_march_{n}_draft is done" for n in range(30)]
    got = {row.doc_id: len(row.secret) for row in personal_data.find_personal_data(texts(rows)).collect()}
    assert all(got[n + 1] == 1 for n in range(30)) and not any(got[n + 31] for n in range(30))


# Shared lines -----------------------------------------------------------------


@pytest.mark.parametrize("indexed_keys", [1 << 20, 1])
def test_shared_lines_go_except_in_the_last_document(texts, indexed_keys):
    shared = ["This line of the licence stands in very many of the files", "  THIS line of the licence stands in very many of the files\t", sentence(5, 12)]
    draw = random.Random(1)
    rows = ["\n".join(draw.choices([*shared, "short", "", sentence(at, 10)], k=6)) for at in range(40)] + [None, "", LONG]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for at, text in enumerate(rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add(at)
    expected = {}
    for at, text in enumerate(rows):
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == at]
        expected[at + 1] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    result = line_dedup.drop_repeated_lines(texts(rows), indexed_keys=indexed_keys)
    assert result.columns == ["doc_id", "text", "id", "key", "n_lines", "n_dropped"]
    assert {row.doc_id: (row.n_lines, row.n_dropped, row.text or "") for row in result.collect()} == expected


@pytest.mark.parametrize("indexed_keys", [1 << 20, 1])
def test_large_ids_next_to_missing_ones_keep_their_lines_apart(texts, indexed_keys):
    first = "This line of the licence stands in very many of the files"
    rows = [((1 << 60) + at, f"{first}\nown {at}") for at in range(6)] + [(None, first), (None, f"{first}\nmore")]
    # A second shared line, so that a small index can't hold all.
    rows += [(at, sentence(3, 12)) for at in range(9)]
    result = line_dedup.drop_repeated_lines(texts(rows).coalesce(1), indexed_keys=indexed_keys).collect()
    kept = {row.doc_id for row in result if not row.n_dropped}
    assert kept == {(1 << 60) + 5, 8}
    assert sorted(row.text for row in result if row.doc_id is None) == ["", "more"]


def test_perfect_hash_survives_packing():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 5000, dtype=np.uint64))
    built = perfect_hash.PerfectHash.build(keys)
    again = perfect_hash.PerfectHash.unpacked(built.packed())
    assert (again.numbers(keys) == built.numbers(keys)).all()


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    assert sorted(perfect_hash.PerfectHash.build(keys).numbers(keys).tolist()) == list(range(len(keys)))
    assert perfect_hash.PerfectHash.build(keys[:0]).numbers(keys[:3]).tolist() == [-1, -1, -1]


# Language model ---------------------------------------------------------------


def test_forward_recursion_sums_over_all_state_paths():
    draw = np.random.default_rng(0)
    normal = lambda values: values / values.sum(-1, keepdims=True)
    model = language_model.Parameters(normal(draw.random(3)), normal(draw.random((3, 3))), normal(draw.random((3, language_model.CLASSES))))
    texts = [draw.integers(0, language_model.CLASSES, size).astype(np.uint16) for size in (1, 4, 2, 5)]
    for text, found in zip(texts, language_model.log_likelihoods(texts, model)):
        total = 0
        for path in itertools.product(range(3), repeat=len(text)):
            chance = model.start[path[0]] * model.emit[path[0], text[0]]
            for before, now, token in zip(path, path[1:], text[1:]):
                chance *= model.move[before, now] * model.emit[now, token]
            total += chance
        assert found == pytest.approx(math.log(total))


@pytest.mark.parametrize("common", [1 << 19, 8])
def test_scores_follow_word_counts_and_beat_them(texts, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    monkeypatch.setattr(language_model, "STATES", 2)
    languages = ["the sea and the sun are in the sky", "la mer et le soleil sont dans le ciel"]
    draw = random.Random(4)
    rows = [" ".join(draw.choices(languages[at % 2].split(), k=30)) for at in range(120)] + [None, "", "Unseen WORDS"]
    tokens = {at + 1: [*(text or "").lower().split(), None] for at, text in enumerate(rows)}
    held = {at: zlib.crc32(str(at).encode()) % 5 == 1 for at in tokens}
    counts = Counter(token for at, own in tokens.items() if not held[at] for token in own)
    total = sum(counts.values())
    result = language_model.score_texts(texts(rows), states=2).collect()
    assert len(result) == len(rows)
    for row in result:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[row.doc_id], len(own), sum(token in counts for token in own), total)
        assert row.base_score == pytest.approx(base)
    out = [row for row in result if row.held_out]
    assert sum(row.score for row in out) > sum(row.base_score for row in out)


# Page text --------------------------------------------------------------------


def test_article_is_cut_from_its_page():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>On&nbsp;rain &amp; wind</h1><p>It <b>rained</b>
    all day.<p>Short.<aside>Read more</aside><form><input>Mail</form><p>5 &lt; 6<br>end</p></article>
    <div id="comments"><p>First! What a very long comment that goes on and on and on, as they do, about nothing at all.</p></div><footer>(c)</footer>"""
    assert main_text.main_text(page) == "On rain & wind It rained all day. Short. 5 < 6 end"
    body = "<p>" + sentence(1, 20) + ".</p><p>Short.</p><p>" + sentence(2, 20) + ".</p>"
    plain = f"<body><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><div>{body}</div><ul><li><a>Next</a><li><a>Last</a><li><a>Top</a></ul>"
    assert main_text.main_text(plain) == f"{sentence(1, 20)}. Short. {sentence(2, 20)}."


def test_teasers_marked_as_articles_are_not_the_article():
    body = [sentence(at, 30) for at in range(4)]
    text = "".join(f"<p>{part}</p>" for part in body)
    card = "<article class=card><h3>Read this next</h3><p>A short teaser.</p></article>"
    assert main_text.main_text(f"<body><div>{text}</div><div>{card}{card}</div>") == " ".join(body)
    assert main_text.main_text(f"<body><div><p>{body[0]}</p></div><article>{text}</article>") == " ".join(body)


@pytest.mark.parametrize("names", ["content has-sidebar", "no-sidebar", "share-enabled", "right-sidebar", "widget"])
def test_layout_names_do_not_hide_the_article(names):
    text = f"<p>{sentence(1, 30)}</p><div class='ad banner'>Buy now</div><p>{sentence(2, 30)}</p>"
    expected = f"{sentence(1, 30)} {sentence(2, 30)}"
    assert main_text.main_text(f'<body><div class="{names}">{text}</div>') == expected
    assert main_text.main_text(f'<body><article><div class="{names}">{text}</div></article>') == expected


def test_short_blocks_of_an_article_are_kept():
    menu = "<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul>"
    head = "<h1>On rain</h1><div>By A. Writer</div><div>4 May</div><div>Weather</div>"
    advert = "<div class=advert>Buy now</div>"
    page = f"<body>{menu}<div>{head}<p>{sentence(1, 30)}</p>{advert}<p>The end.</p></div><div>Imprint</div>{menu}"
    assert main_text.main_text(page) == f"On rain By A. Writer 4 May Weather {sentence(1, 30)} The end."


PROSE = "The river rose for three days and nobody in the valley could remember such a spring before. " * 3


@pytest.mark.parametrize(
    "page,ending",
    [
        (f"<article><p>{PROSE}</p><svg class=icon/><p>The end.</p></article>", "The end."),
        (f"<head><title>x</title></head><body><form action=a><div><p>{PROSE}</p><p>{PROSE}</p></div></form></body>", "before."),
        (f"<html><head><meta charset=utf-8><title>x</title><body><div><p>{PROSE}</p></div></body>", "before."),
        (f"<article><p>{PROSE}</p><div class='share-price'>12 pounds</div><p class='notice-period'>Three months</p><p class='site-footer'>About</p></article>", "12 pounds Three months"),
        *[("<div class=widget>" * deep + f"<p>{PROSE}</p><div class=ad>Buy now</div><p>{PROSE}</p>" + "</div>" * deep, "before.") for deep in (8, 9, 500)],
    ],
)
def test_markup_habits_cost_no_text(page, ending):
    text = main_text.main_text(page)
    assert text.startswith("The river rose") and text.endswith(ending) and "Buy now" not in text


def test_very_long_pages_are_read_whole():
    blocks = [f"{at} {PROSE}".strip() for at in range(3000)]
    page = "<nav><a href=a>Home</a></nav><div>" + "".join(f"<p>{block}</p>" for block in blocks) + "</div><footer>About</footer>"
    assert main_text.main_text(page) == " ".join(blocks)


def test_odd_pages_have_a_result(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", "<nav>never closed"), (5, "u", "a < b"), (5, "u", "a < b")]
    result = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((row.page_id, row.text, row.n_chars) for row in result) == [(1, "", 0), (2, "", 0), (3, "<p", 2), (4, "", 0), (5, "a < b", 5), (5, "a < b", 5)]


# Benchmark leaks --------------------------------------------------------------


def test_leaks_are_found_also_with_other_values(spark, texts):
    question = "Alice has 12 apples and buys 7 kg of pears. How much does Alice carry when the 12 apples weigh 2 kg?"
    items = spark.createDataFrame([(1, question), (2, sentence(9, 30)), (3, None), (4, "too short")], "item_id long, text string")
    rows = [
        sentence(20, 50) + " " + question + " " + sentence(21, 50),
        "Bob has 31 apples and buys 9 pounds of pears. How much does Bob carry when the 31 apples weigh 5 pounds?",
        "Bob has 31 apples and buys 9 kg of pears. How much does Carl carry when the 8 apples weigh 5 mg?",
        sentence(9, 30).upper(),
        " ".join(sentence(9, 30).split()[:15]),
        "too short",
        None,
        "",
        LONG,
    ]
    documents = texts(rows)
    found = decontaminate.benchmark_leaks(documents, items).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(1, 1), (2, 1), (4, 2), (6, 4)}
    kept = decontaminate.drop_leaking(documents, items)
    assert kept.columns == documents.columns and sorted(row.doc_id for row in kept.collect()) == [3, 5, 7, 8, 9]


def test_copies_are_found_whatever_their_capitals():
    questions = decontaminate.Questions([(1, b"What is the capital of France?"), (2, b"Which river did Otto Lilienthal cross on foot near Stendal?")], 5)
    copies = [
        b"Question 3\nWhat is the capital of France?",
        b"1) What is the capital of Spain?",
        b"which river did otto lilienthal cross on foot near stendal?",
        b"SO, WHICH RIVER DID OTTO LILIENTHAL CROSS ON FOOT NEAR STENDAL?",
        b"The capital of France is what it is.",
    ]
    found = questions.found_in(copies, 0.8)
    assert sorted((text, questions.ids[item]) for text, item, _ in found) == [(0, 1), (1, 1), (2, 2), (3, 2)]


def test_items_without_template_windows_are_found_as_a_whole():
    items = [b"What is 12 + 7 * 3?", b"Define entropy.", b"Add 1 2 3 4 5 6 7 8 9", b"", b"?"]
    questions = decontaminate.Questions(list(enumerate(items)), 5)
    copies = [
        b"Exercise 4\nWhat is 12 + 7 * 3 ? Define enthalpy.",
        b"What is 12 - 7 * 3? What is 12 + 7 * 4? What is 12 + -7 * 3?",
        b"Now define ENTROPY!",
        b"add 1 2 3 4 5 6 7 8 9 10",
        b"Add 1 2 3 4 5 6 7 8",
        b"9 ?",
        b"",
    ]
    assert sorted(questions.found_in(copies, 0.8)) == [(0, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0)]


# SimHash ----------------------------------------------------------------------


def plain_fingerprint(text):
    words = WORDS.findall(text.lower())
    shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def plain_groups(marks, bits):
    group = {at: at for at in marks}
    for a, b in itertools.combinations(marks, 2):
        if (marks[a] ^ marks[b]).bit_count() <= bits:
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {at: new if own == old else own for at, own in group.items()}
    return group


def test_near_duplicates_are_grouped_like_all_pairs(texts):
    base = sentence(1, 400).split()
    rows = [" ".join(base[:at] + ["changed"] + base[at + 1 :]) for at in range(0, 400, 8)]
    rows += [sentence(at, 60) for at in range(40)] + [sentence(3, 60).upper(), "", None, "  ", "one", "one two", LONG]
    marks = {at + 1: plain_fingerprint(text or "") for at, text in enumerate(rows)}
    result = simhash.near_duplicate_groups(texts(rows)).collect()
    assert {row.doc_id: row.fingerprint for row in result} == {at: f"{mark:016x}" for at, mark in marks.items()}
    assert {row.doc_id: row.component_id for row in result} == plain_groups(marks, 3)
    kept = simhash.keep_one_of_each(texts(rows))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(plain_groups(marks, 3).values()))


@pytest.mark.parametrize("bits", [0, 1, 3, 5])
def test_grid_join_finds_every_near_pair(spark, bits):
    draw = random.Random(bits)
    marks = [draw.getrandbits(64) for _ in range(40)]
    marks += [mark ^ sum(1 << bit for bit in draw.sample(range(64), size)) for mark in marks for size in (1, 2, 3, 4, 5, 6)]
    signed = lambda mark: mark - (1 << 64) if mark >> 63 else mark
    table = spark.createDataFrame([(signed(mark),) for mark in set(marks)], "fingerprint long")
    found = {(row.a, row.b) for row in simhash.near_fingerprints(table, bits).collect()}
    pairs = itertools.combinations(sorted(map(signed, set(marks))), 2)
    assert found == {(a, b) for a, b in pairs if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(at, at + 1) for at in range(60)] + [(100, 101 + at) for at in range(60)] + [(5, 5), (None, 3)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    groups = defaultdict(set)
    for row in rows:
        groups[row.label].add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 161))]


# Quality ----------------------------------------------------------------------


def plain_statistics(text):
    words = WORDS.findall(text)
    windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
    counts, seen, repeated = Counter(windows), set(), 0
    covered = {at + step for at, window in enumerate(windows) if counts[window] > 1 for step in range(5)}
    for line in text.split("\n"):
        if WORDS.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_statistics_and_learned_rules(spark, texts):
    good = [sentence(at, 40) for at in range(60)]
    bad = [" ".join(word + "##" for word in text.split()) for text in good]
    odd = [None, "", " \n ", "a b c d e " * 5, "x y\nx y\n\nx y", "é😀 " * 12, LONG]
    rows = good + bad + odd
    labels = spark.createDataFrame([(at + 1, int(at < 60)) for at in range(0, 120, 2)] + [(125, None)], "doc_id long, quality int")
    result = {row.doc_id: row for row in quality_rules.judge_quality(texts(rows), labels).collect()}
    for at, text in enumerate(rows):
        row, expected = result[at + 1], plain_statistics(text or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    assert all(result[at + 1].kept == (at < 60) for at in range(120))
    unlabelled = quality_rules.judge_quality(texts(rows), labels.limit(0)).collect()
    assert all(row.kept != row.base_failed for row in unlabelled)


def test_classifier_rejects_flawed_and_abusive_texts(spark, texts):
    good = [sentence(at, 50) for at in range(150)]
    # Invented insults in an invented language are learned from labels.
    abusive = [sentence(at, 25) + " grumfel " + sentence(at + 500, 25) for at in range(200, 230)]
    rows = good + abusive + [sentence(at, 40).upper() for at in range(20)] + [sentence(7, 20) + " you stupid clown " + sentence(8, 20), None, "", LONG]
    documents = texts(rows)
    labels = spark.createDataFrame([(at + 1, int(at >= 150)) for at in range(0, 180, 2)], "doc_id long, toxic int")
    terms = quality_classifier.learn_abusive_terms(documents, labels)
    scored = quality_classifier.score_quality(documents, abusive_terms=terms)
    assert scored.columns == [*documents.columns, "quality_score"]
    kept = {row.doc_id for row in scored.collect() if row.quality_score >= 0.5}
    assert kept == {*range(1, 151), 202, 203}


def test_one_listed_word_does_not_condemn_a_long_text(texts):
    good = [sentence(at, 400) for at in range(100)]
    long_ones = [sentence(501, 400) + " He took the trash out before work.", sentence(502, 400) + " A clown at the circus."]
    # Insults made up for the test.
    abusive = [" ".join(f"{sentence(at * 40 + k, 20)} you stupid clown" for k in range(20)) for at in range(30, 40)]
    scored = quality_classifier.score_quality(texts(good + long_ones + abusive)).collect()
    assert {row.doc_id for row in scored if row.quality_score >= 0.5} == set(range(1, 103))


def test_repeated_phrases_are_a_flaw_at_any_length():
    junk = [(sentence(1, 5) + " ").encode() * times for times in (10, 300, 399, 400, 500, 5000)]
    prose = " ".join(f"{word}{at % 700}" for at, word in enumerate(sentence(2, 9000).split())).encode()
    words = index_words([*junk, prose])
    flags, _ = quality_classifier._word_facts(words.distinct, set())
    votes = quality_classifier.votes_of(words, flags)[:, quality_classifier.VOTERS.index("few_kinds")]
    assert votes.tolist() == [1] * len(junk) + [0]


# Fixity -----------------------------------------------------------------------


def test_audit_names_exactly_the_damaged_records(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 50)
    monkeypatch.setattr(fixity, "BRANCHES", 3)
    first = {(archive, at * 10): f"record {archive} {at}" for archive in "ab" for at in range(100)} | {("c", 0): None}
    second = dict(first) | {("a", 330): "damaged", ("b", 5000): "new"}
    del second["b", 990]
    table = lambda records: fixity.record_hashes(spark.createDataFrame([(*key, value) for key, value in records.items()], "archive string, start long, record string"))
    found = fixity.damaged_records(table(first), table(second)).collect()
    assert sorted((row.archive, row.start, row.status) for row in found) == [("a", 330, "changed"), ("b", 990, "missing"), ("b", 5000, "extra")]
    assert not fixity.damaged_records(table(first), table(first)).collect()


# Byte-pair encoding -----------------------------------------------------------


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def test_encoding_equals_tiktoken_and_decodes(texts, ranks):
    import tiktoken

    vocabulary = bpe.Vocabulary.from_lines(ranks)
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    draw = random.Random(1)
    rows = ["".join(draw.choice("abcdeimnorst AEé ñ漢😀12.,\n\t'  ") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    rows += [None, "", " ", "  a", "a  b ", "don't 've", "ab" * 3000, sentence(1, 200)]
    got = {row.doc_id: row for row in bpe.encode_texts(texts(rows), ranks).collect()}
    for at, text in enumerate(rows):
        assert np.frombuffer(got[at + 1].ids, "<u4").tolist() == other.encode_ordinary(text or "")
        assert bytes(got[at + 1].decoded) == (text or "").encode()


def test_prefix_table_grows_and_changes_exactly(ranks):
    vocabulary = bpe.Vocabulary.from_lines(ranks)
    draw = random.Random(2)
    table, data = bpe.PrefixTable(vocabulary), b""
    for _ in range(40):
        new = "".join(draw.choice("thereation") for _ in range(draw.randint(1, 8))).encode()
        if draw.random() < 0.5:
            table.append(new)
            data += new
        else:
            start = draw.randint(0, len(data))
            end = draw.randint(start, len(data))
            table.replace(start, end, new)
            data = data[:start] + new + data[end:]
        assert table.tokens() == bpe.PrefixTable(vocabulary, data).tokens()


# Empty tables -----------------------------------------------------------------


def test_empty_tables_give_empty_results(spark, texts, ranks):
    none = texts(["x"]).limit(0)
    items = spark.createDataFrame([(1, sentence(1, 20))], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_classifier.learn_abusive_terms(none, labels) == []
    for result in (
        personal_data.find_personal_data(none),
        line_dedup.drop_repeated_lines(none),
        language_model.score_texts(none),
        decontaminate.benchmark_leaks(none, items),
        decontaminate.drop_leaking(none, items),
        simhash.near_duplicate_groups(none),
        quality_rules.judge_quality(none, labels),
        quality_classifier.score_quality(none),
        bpe.encode_texts(none, ranks),
    ):
        assert result.count() == 0
    assert decontaminate.benchmark_leaks(texts([sentence(1, 20)]), items.limit(0)).count() == 0
