"""Tests for error-correcting output codes and language identification on unseen text."""

from dataclasses import replace
from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reviewloom.llm import queries
from reviewloom.llm.corpus import read_documents
from reviewloom.llm.language import (
    MAX_LANGUAGES,
    codewords,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from tests.compare import assert_rows_equal, records, to_tuples
from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)

# Twelve synthetic languages with distinct but overlapping alphabets.
ALPHABETS = {
    f"l{n:02}": "".join(Random(n).sample("abcdefghijklmnopéßжя", 9)) for n in range(12)
}


def labelled(spark, languages, docs_per_language=20):
    rows = [
        (n, random_text(n, 80, ALPHABETS[lang]), lang)
        for lang in languages
        for n in range(docs_per_language)
    ]
    edge_case_rows = [
        (1, None, "none"),
        (2, "123 !", "digits"),
        (3, "unlabelled", None),
    ]
    return with_clashing_columns(documents(spark, rows + edge_case_rows, "lang string"))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark, ALPHABETS))


def predict_languages(spark, model, texts):
    predictions = identify_languages(make_documents(spark, texts), model).orderBy(
        "doc_id"
    )
    return to_tuples(predictions.select("lang_pred", "score", "ambiguous"))


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (6, 16), (7, 8), (60, 8)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codebook = codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(codebook, 2))
        >= distance
    )
    assert (np.ptp(codebook, axis=0) == 2).all()


def test_each_language_has_unique_codeword():
    assert len(np.unique(codewords(MAX_LANGUAGES), axis=0)) == MAX_LANGUAGES


def test_identifies_unseen_texts_despite_three_corrupted_classifiers(spark, model):
    texts = [
        random_text(f"unseen {lang}", 30, alphabet)
        for lang, alphabet in ALPHABETS.items()
    ]
    corruption_factors = np.where(
        np.arange(model.log_odds.shape[1]) < 3, -0.5, 1
    ).astype(np.float32)
    for model_variant in (
        model,
        replace(model, log_odds=model.log_odds * corruption_factors),
    ):
        predictions = predict_languages(spark, model_variant, texts)
        assert [(lang, ambiguous) for lang, _, ambiguous in predictions] == [
            (lang, False) for lang in ALPHABETS
        ]


def test_prediction_uses_full_text(spark, model):
    text = f"{random_text(1, 5_000, ALPHABETS['l00'])} {random_text(2, 100_000, ALPHABETS['l01'])}"
    assert predict_languages(spark, model, [text])[0][0] == "l01"


def test_edge_case_rows_are_undetermined_or_ambiguous(spark, model):
    unambiguous_text = random_text("clear", 30, ALPHABETS["l05"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 😀"),
        (4, "漢字だけ"),
        *[(None, unambiguous_text)] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    predictions = {
        row["doc_id"]: row for row in records(identify_languages(docs, model))
    }
    assert {
        (predictions[n]["lang_pred"], predictions[n]["score"]) for n in (1, 2, 3)
    } == {("und", 0.0)}
    assert predictions[4]["ambiguous"] and predictions[4]["lang_pred"] in ALPHABETS
    assert 0 < predictions[4]["score"] < predictions[None]["score"] <= 1
    assert_rows_equal(
        filter_identified_documents(docs, model),
        to_tuples(docs.filter("doc_id IS NULL")),
    )


def test_fits_model_with_one_or_zero_languages(spark):
    monolingual_model, empty_model = (
        fit_language_model(labelled(spark, languages)) for languages in (["l03"], [])
    )
    assert predict_languages(spark, monolingual_model, ["text", None]) == [
        ("l03", 1.0, False),
        ("und", 0.0, False),
    ]
    assert predict_languages(spark, empty_model, ["text"]) == [("und", 0.0, False)]
    assert_rows_equal(
        filter_identified_documents(
            make_documents(spark, ["text", "12", None]), empty_model
        ),
        [(0, "text")],
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    predictions = records(
        queries.document_languages(spark, sample_dir).join(docs, "doc_id")
    )
    assert len(predictions) == docs.count()
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == row["lang"] for row in predictions if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98
    assert np.mean([row["ambiguous"] for row in predictions]) <= 0.01


def test_held_out_labels_are_excluded_from_training(spark):
    docs = make_documents(spark, [random_text(n, 20) for n in range(40)])
    is_held_out = F.crc32(col("doc_id").cast("string")) % 5 == 0
    docs = docs.withColumn("lang", when(is_held_out, "secret").otherwise("open"))
    assert queries.corpus_language_model(docs).languages == ["open"]
