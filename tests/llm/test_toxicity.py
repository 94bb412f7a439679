"""Tests for word deobfuscation and toxicity scoring of held-out documents. All texts and insults are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from auditlens.llm.deobfuscation import Deobfuscator
from auditlens.llm.toxicity import fit_toxicity, is_held_out
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df

NON_TOXIC_WORDS = (
    "a i the and you are that what good book letter will see street coffee little garden morning people study idea "
    "lost more story train travel music window paper summer answer question river mountain kitchen friend is it"
).split()
TOXIC_WORDS = ["idiot", "stupid", "loser", "moron", "trash"]
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0S3R": "loser",
    "m o r o n": "moron",
    "t.r.a.s.h": "trash",
    "stuuuupiiid": "stupid",
    "idiiot": "idiot",
    "l 0 s 3 r": "loser",
    "m*ron": "moron",
    "tr4shhhh": "trash",
    "stu-pid": "stupid",
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    word_lists = [
        rng.choices(NON_TOXIC_WORDS, k=rng.randrange(5, 120)) for _ in range(900)
    ]
    for words in word_lists[::5]:
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in corpus]
    labels += [(None, 1), (1, None), (0, 1), (9001, 0), (-1, 1)]
    docs_df = make_documents_df(spark, corpus + EDGE_CASE_DOCUMENTS, "toxic", "score")
    return fit_toxicity(docs_df, make_labels_df(spark, labels).filter(~is_held_out()))


def score_documents(spark, model, rows):
    return [
        row[0] for row in make_documents_df(spark, rows).select(model.score()).collect()
    ]


@pytest.mark.parametrize(("disguised", "plain"), OBFUSCATED_WORDS.items())
def test_restores_obfuscated_words(model, disguised, plain):
    restored = Deobfuscator(model.character_costs).restore(
        [f"You {disguised}, see!".encode()]
    )
    assert restored == [f"you {plain}, see!".encode()]


def test_unobfuscated_text_is_unchanged(model):
    texts = [
        b"a good little book, 2024 or $5",
        b"",
        "été 東京 🙂".encode(),
        b"is it a letter? see the street!",
    ]
    assert Deobfuscator(model.character_costs).restore(texts) == texts


def test_accuracy_on_held_out_documents(spark, corpus, model):
    held_out_df = make_documents_df(spark, corpus).filter(is_held_out())
    is_correct = (model.score() >= 0.7) == (F.col("doc_id") % 5 == 0)
    assert (
        held_out_df.select(is_correct.cast("int").alias("right"))
        .agg(F.avg("right"))
        .first()[0]
        > 0.99
    )


def test_detects_toxicity_despite_obfuscation_and_long_padding(spark, model):
    padding = "the good book " * 100_000
    texts = [f"you are the {obfuscated} people" for obfuscated in OBFUSCATED_WORDS] + [
        f"{padding} 1d10t"
    ]
    *toxic_scores, clean_score = score_documents(
        spark, model, list(enumerate([*texts, padding]))
    )
    assert min(toxic_scores) >= 0.7 > clean_score


def test_score_increases_with_distinct_forms_of_stem_but_not_with_repetition(
    spark, model
):
    texts = [
        "the idiots see you",
        "the idiots idiots idiots",
        "the idiots idiotic idiotism",
    ]
    single_score, repeated_score, varied_score = score_documents(
        spark, model, list(enumerate(texts))
    )
    assert single_score == pytest.approx(repeated_score) and varied_score > max(
        single_score, 0.7
    )


def test_learning_a_stem_requires_two_toxic_documents(spark, corpus):
    def make_word_forms(stem):
        return " ".join(stem + suffix for suffix in ("s", "ic", "ish", "y", "ed", "er"))

    clean_rows = [(doc_id, text) for doc_id, text in corpus if doc_id % 5]
    toxic_rows = [
        (-1, make_word_forms("moron")),
        (-2, f"you {make_word_forms('moron')}"),
        (-3, make_word_forms("trash")),
    ]
    labels = [(doc_id, int(doc_id < 0)) for doc_id, _ in clean_rows + toxic_rows]
    model = fit_toxicity(
        make_documents_df(spark, clean_rows + toxic_rows), make_labels_df(spark, labels)
    )
    two_doc_score, one_doc_score = score_documents(
        spark,
        model,
        [
            (1, f"what {make_word_forms('moron')}"),
            (2, f"what {make_word_forms('trash')}"),
        ],
    )
    assert two_doc_score >= 0.7 > 0.1 > one_doc_score


def test_edge_case_documents_score_low_and_are_retained(spark, model):
    assert all(
        0 <= score < 0.3 for score in score_documents(spark, model, EDGE_CASE_DOCUMENTS)
    )
    docs_df = make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (1, "idiot")], "score")
    assert list(map(tuple, model.reject(docs_df).collect())) == [
        (*row, "score") for row in EDGE_CASE_DOCUMENTS
    ]


def test_model_trained_on_empty_input_rejects_nothing(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert (
        score_documents(spark, model, []) == []
        and score_documents(spark, model, [(1, "1d10t")])[0] < 0.7
    )
