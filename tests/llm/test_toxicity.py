"""Test text deobfuscation and toxicity scoring on held-out labels. The insults are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import combinations, product
from string import ascii_lowercase

import numpy as np
import pytest

from ledgerlight.llm import toxicity
from ledgerlight.llm.deobfuscation import (
    build_lattice,
    deobfuscate_text,
    viterbi_decode,
)
from ledgerlight.llm.reports import toxicity_scores
from ledgerlight.llm.toxicity import drop_toxic, score_documents, train_toxicity
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import assert_rows, collect_rows, read_stored_records

INSULTS = ["idiot", "stupid", "loser", "worthless"]


def labels(spark, label_rows):
    return with_conflicting_columns(
        create_local_df(spark, label_rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), []
    for n in range(400):
        words = rng.sample(INSULTS, 2) if n % 4 == 0 else ["good", "book"]
        texts.append((n, f"{prose(n, 30)} {' '.join(words)} {prose(-n, 9)}"))
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (900, None),
        (901, 0),
    ]
    return train_toxicity(
        documents(spark, texts + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    cases = [
        ("you 1d10t!", "you idiot!"),
        ("a 1053r and $tup!d", "a loser and stupid"),
        ("such an: i d i o t, truly", "such an: idiot, truly"),
        ("S.T.U.P.I.D", "STUPID"),
        ("s t u p i d l o s e r", "stupid loser"),
        ("stuuuuupid worthlessssss iiddiioott", "stupid worthless idiot"),
        ("w 0 r 7 h l 3 3 3 $ $", "worthless"),
        ("goooood b00k", "good book"),
        ("i. d. i. o. t", "idiot"),
        ("an i - d - i - o - t!", "an idiot!"),
        ("l  o  s  e  r", "loser"),
        ("l\no\ns\ne\nr", "loser"),
        ("ñoé stu pid book", "ñoé stupid book"),
        ("stuupid idioot", "stupid idiot"),
        ("st*pid, w*rthl*ss lo**r", "stupid, worthless loser"),
        ("a *good* book", "a *good* book"),
        ("stu", "stu"),
        ("pid", "pid"),
        ("A good book, 2 for 10.50 in 2024!", "A good book, 2 for 10.50 in 2024!"),
        ("ñoé 漢字\0😀", "ñoé 漢字 😀"),
        (None, ""),
    ]
    docs = documents(spark, [(0, text) for text, _ in cases])
    assert_rows(docs.select("text", deobfuscate_text("text", model.characters)), cases)


def test_homoglyphs_and_invisible_chars_are_normalized_only_in_latin_words(
    spark, model
):
    cases = [
        ("you idi\N{CYRILLIC SMALL LETTER O}t", "you idiot"),
        ("1\N{GREEK SMALL LETTER OMICRON}s\N{CYRILLIC SMALL LETTER IE}rrr", "loser"),
        ("\N{CYRILLIC SMALL LETTER DZE}tu\N{ZERO WIDTH SPACE}pid", "stupid"),
        ("wor\N{SOFT HYPHEN}thle\N{ZERO WIDTH JOINER}ss", "worthless"),
    ]
    plain_texts = [
        "это с его сестрой, а у нас a good book",
        "ο καιρός",
        "👩\N{ZERO WIDTH JOINER}🔬",
    ]
    cases += zip(plain_texts, plain_texts)
    docs = documents(spark, [(0, text) for text, _ in cases])
    assert_rows(docs.select("text", deobfuscate_text("text", model.characters)), cases)


def test_viterbi_matches_brute_force_minimum_cost_path(model):
    costs = model.characters.value
    rng = random.Random(0)

    def compute_path_cost(path):
        context, total = [0, 0, 0], 0.0
        for output, arc_cost, allowed_prev in [*path, (" ", 0, ())]:
            total += (
                np.inf if allowed_prev and context[-1] not in allowed_prev else arc_cost
            )
            if output:
                symbol = (
                    ascii_lowercase.find(output[0].lower()) + 1
                    if output.isascii()
                    else 27
                )
                ngram_index = np.ravel_multi_index([*context[-3:], symbol], [28] * 4)
                total += float(costs[ngram_index]) if ngram_index else 0
                context = [*context, symbol] if symbol else [0, 0, 0]
        return total

    for _ in range(80):
        lattice = build_lattice("".join(rng.choices("sstuuo1!0é  .*", k=6)))
        paths = [
            (compute_path_cost(path), "".join(arc.meant for arc in path))
            for path in product(*lattice)
        ]
        decoded, cost = viterbi_decode(lattice, memoryview(costs))
        assert (
            cost == pytest.approx(min(paths)[0])
            and (pytest.approx(cost), decoded) in paths
        )


def test_character_model_probabilities_sum_to_one(model):
    probabilities = np.exp(-model.characters.value.reshape(-1, 28))
    assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-4)


def test_drops_obfuscated_insults_and_keeps_edge_case_rows(spark, model):
    insults = ["stupid idiot", "57up1d 1d10t", "L-O-S-E-R, stuuupid"]
    toxic_rows = [(n, f"{prose(n, 20)}, {insult}") for n, insult in enumerate(insults)]
    docs = documents(spark, toxic_rows + EDGE_CASE_ROWS)
    assert_rows(drop_toxic(docs, model), collect_rows(docs)[len(toxic_rows) :])


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = prose(0, 70_000)
    docs = documents(
        spark, [(0, text), (1, text + " 1d10t l0ser" * 20), (2, None), (3, "")]
    )
    scores = dict(collect_rows(score_documents(docs, model)))
    assert 0 <= scores[0] < 0.5 < scores[1] <= 1 and scores[2] == scores[3] < 0.5


def test_learns_rare_insult_from_two_toxic_docs_despite_one_non_toxic_use(spark):
    repeated_insult = "zorblat " * 12
    suffixes = {
        0: repeated_insult,
        10: repeated_insult,
        1: "zorblat",
        20: "idiot " + "kettle " * 900,
    }
    texts = [
        (n, f"{prose(n, 60)} {suffixes.get(n, 'book' if n % 10 else 'idiot')}")
        for n in range(300)
    ]
    labels_df = labels(spark, [(n, int(n % 10 == 0)) for n in range(300)])
    trained_model = train_toxicity(documents(spark, texts), labels_df)
    held_out_rows = [
        (0, prose(500, 60) + " zorblat" * 9),
        (1, prose(501, 60) + " kettle" * 900),
    ]
    assert_rows(
        drop_toxic(documents(spark, held_out_rows), trained_model).select("doc_id"),
        [(1,)],
    )


def test_model_trained_without_toxic_examples_drops_nothing(spark):
    docs = documents(spark, [(1, "idiot"), (2, None)])
    for texts, label_rows in (([], []), ([(1, "idiot")], [(1, 0)])):
        trained_model = train_toxicity(
            documents(spark, texts), labels(spark, label_rows)
        )
        assert drop_toxic(docs, trained_model).count() == 2
    assert score_documents(documents(spark, []), trained_model).isEmpty()


def test_decoder_restores_recall_on_obfuscated_text(spark, model, monkeypatch):
    obfuscators = [
        lambda word: word.translate(str.maketrans("ioest", "10357")),
        lambda word: word[:2] + word[2] * 2 + word[3:],
        lambda word: f"{word[:3]} {word[3:]}",
        lambda word: f"{word[:2]}*{word[3:]}",
        ". ".join,
        " - ".join,
    ]
    pairs = product(obfuscators, combinations(INSULTS, 2))
    texts = [
        f"{prose(1000, 30)}, {', '.join(map(obfuscate, insults))}"
        for obfuscate, insults in pairs
    ]
    docs = documents(spark, enumerate(texts))
    false_negatives = drop_toxic(docs, model).count()
    monkeypatch.setattr(toxicity, "restore_texts", lambda texts, _: texts)
    assert false_negatives <= 1 and drop_toxic(docs, model).count() == len(texts) == 36


def test_precision_and_recall_on_held_out_labels(spark, exports):
    export = str(exports / "sf0.1")
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_stored_records(export, "labels")
    }
    rows = collect_rows(toxicity_scores(spark, export))
    assert len(rows) == len(read_stored_records(export, "documents"))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 5 == 0) for n, held_out, *_ in rows
    )
    outcomes = [
        (true_labels[n], predicted)
        for n, held_out, _, predicted in rows
        if held_out and n in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= 0.90 * (true_positives + outcomes.count((1, 0)))


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    toxicity.save_toxicity(spark, model, str(tmp_path / "model"))
    loaded_model = toxicity.load_toxicity(spark, str(tmp_path / "model"))
    docs = documents(spark, [(1, "1d10t s t u p i d"), (2, "good book"), (3, None)])
    assert_rows(
        score_documents(docs, loaded_model), collect_rows(score_documents(docs, model))
    )
