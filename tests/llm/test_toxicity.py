"""Texts here are random syllables; a few invented words stand for insults."""

import random

import numpy as np

from farebox.llm.toxicity import distances, fit, toxic_marks

INSULTS = ["grumbok", "vexitor", "slombard"]


def labelled_texts(seed, copies):
    """Ordinary and toxic texts, and copies of one toxic text whose other words occur nowhere else."""
    draw = random.Random(seed)

    def words(n):
        return ["".join(draw.choices(["an", "the", "or", "in", "es", "ti", "ha"], k=draw.randint(1, 4))) for _ in range(n)]

    rows = [(" ".join(words(40)), 0) for _ in range(400)]
    for i in range(90):
        text = words(40)
        text[draw.randrange(40)] = INSULTS[i % 3]
        rows.append((" ".join(text), 1))
    copied = " ".join(["zu" + a + b for a in "bcdfgklm" for b in ("ka", "lo", "mi")] + INSULTS[:1])
    rows += [(copied, 1)] * copies
    draw.shuffle(rows)
    return [list(column) for column in zip(*rows)]


def test_copies_of_one_text_do_not_crowd_out_marks():
    marks = toxic_marks(*labelled_texts(1, copies=60))
    assert {f" {word}".encode() for word in INSULTS} <= set(marks)
    assert len(marks) <= len(INSULTS) + 4


def test_unseen_texts_with_many_copies_in_training():
    dictionaries, weights = fit(*labelled_texts(2, copies=60))
    texts, toxic = labelled_texts(3, copies=0)
    score = 1 / (1 + np.exp(-np.array([distances(text, dictionaries) for text in texts]) @ weights))
    found, toxic = score >= 0.7, np.array(toxic) == 1
    assert found[toxic].mean() >= 0.9 and found[~toxic].mean() <= 0.02


def test_texts_without_marks():
    assert toxic_marks([], []) == [] and toxic_marks(["", "a b"], [1, 0]) == []
