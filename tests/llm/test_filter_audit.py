"""The filter audit against applying the five filters one after the other."""

import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

from ledgerlens.llm.filter_audit import audit_filters, shapley_weights

WORDS = [f"word{i}" for i in range(200)]


def fails(name: str, text: str) -> bool:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }[name]


def brute_force(docs, labels):
    """Every step of every order, as in the operator's result."""
    good, toxic = ({i for i, *flags in labels if flags[at] == 1 and i is not None} for at in (0, 1))
    texts = [(i, t or "", lang or "") for i, t, lang in docs]
    copies = {at for at, (i, t, _) in enumerate(texts) if i is not None and any(u == t and j is not None and j < i for j, u, _ in texts)}
    failed = [{f for f in "ABCD" if fails(f, t)} | ({"E"} if at in copies else set()) for at, (_, t, _) in enumerate(texts)]
    out, shapley = {}, Counter()
    for part in {lang for *_, lang in texts}:
        rows = [at for at, (*_, lang) in enumerate(texts) if lang == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [at for at in left if name in failed[at]]
                left = [at for at in left if name not in failed[at]]
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(name in failed[at] for at in rows) - len(gone),
                    sum(failed[at] == {name} for at in rows),
                    sum(texts[at][0] in good for at in gone),
                    sum(texts[at][0] in toxic for at in gone),
                )
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_every_step_matches_filtering_in_turn(spark):
    # Texts made up so that each filter fails alone and with others.
    fine, repeated = " ".join(WORDS[:120]), " ".join(WORDS[:60] * 2)
    texts = [
        fine, fine, fine, repeated, fine.upper(), fine + " #", repeated.upper() + "$", "short", "SHORT", "", None, " \t\n\x0b ",
        " ".join(WORDS[:99]), " ".join(WORDS[:100]), "é " * 50, " ".join(WORDS * 40), "a\x1cb " * 100, "short", fine,
    ]
    docs = [(40 - i, t, [None, "en", "de", ""][i % 4]) for i, t in enumerate(texts)]
    docs += [docs[0], docs[0], (docs[3][0], fine, "en"), (None, fine, "en"), (None, None, None)]
    labels = [(40 - i, i % 2, None if i % 5 == 0 else i % 3 % 2) for i in range(12)] + [(40, 1, 1), (None, 1, 1)]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, lang string, failed int, n int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(frame, known).collect()}
    assert got == brute_force(docs, labels)
    assert audit_filters(frame.limit(0), known).count() == 0
    assert audit_filters(frame, known.limit(0)).filter("good_lost + toxic_lost > 0").count() == 0


def test_least_squares_give_the_shapley_value():
    for players in (2, 3, 5):
        for i, weights in enumerate(shapley_weights(players)):
            for coalition, weight in enumerate(weights[1:], 1):  # without members nothing is removed
                size, inside = coalition.bit_count(), coalition >> i & 1
                order = factorial(size - inside) * factorial(players - size - 1 + inside)
                assert weight == Fraction(order, factorial(players)) * (1 if inside else -1)
