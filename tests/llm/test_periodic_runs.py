"""Periodic runs against a plain search, on small texts made up for the tests."""

import random

import pytest

from fleetlife.llm import periodic_runs


def plain_runs(words, least_words, least_turns):
    out = []
    for period in range(1, len(words) // least_turns + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smallest = all(any(words[k] != words[k + q] for k in range(at, at + length - q)) for q in range(1, period))
            if end > at and length >= max(least_words, least_turns * period) and smallest:
                out.append((at, length, period))
            at = max(end, at + 1)
    return sorted(out, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_words,least_turns", [(6, 4), (2, 2), (5, 3)])
def test_runs_match_plain_search(least_words, least_turns):
    draw = random.Random(4)
    texts = []
    for _ in range(600):
        letters = "abcdefg"[: draw.choice([1, 2, 3, 6])]
        words = draw.choices(letters, k=draw.randint(0, 30))
        words[10:10] = draw.choices(letters, k=draw.randint(1, 7)) * draw.randint(0, 6)
        texts.append(" ".join(words).encode())
    found = periodic_runs.runs_of_texts(texts, least_words, least_turns)
    assert [found.get(at, []) for at in range(len(texts))] == [plain_runs(text.split(), least_words, least_turns) for text in texts]


def test_documents_keep_the_first_period(texts):
    rows = ["say  it again\tsay it again say it again say it again\nnow", None, "", " \n", "one word", "la " * 50_000, "la " * 6, "la " * 5]
    got = {row.doc_id: (row.text, [tuple(run) for run in row.runs]) for row in periodic_runs.collapse_runs(texts(rows)).collect()}
    assert got == {
        1: ("say it again now", [(0, 12, 3)]),
        2: ("", []),
        3: ("", []),
        4: ("", []),
        5: ("one word", []),
        6: ("la", [(0, 50_000, 1)]),
        7: ("la", [(0, 6, 1)]),
        8: ("la la la la la", []),
    }
    assert periodic_runs.collapse_runs(texts(rows).limit(0)).collect() == []
