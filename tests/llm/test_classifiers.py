from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from outlay.llm.boosting import fit_forest
from outlay.llm.language import identify_language, learn_dictionaries
from outlay.llm.quality import score_quality, train_quality_model
from outlay.llm.sampling import sample_documents
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column_by_id,
    documents,
    generate_text,
    words,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    languages = [*SYLLABLES, "south"] * 10
    rows = [
        (n, generate_text(200, n, language), language)
        for n, language in enumerate(languages)
    ]
    rows += [
        (None, None, "north"),
        (98, "123", "wordless"),
        (99, generate_text(200, 99), None),
    ]
    return learn_dictionaries(table(spark, LABELLED_SCHEMA, rows))


def test_identifies_language_of_unseen_texts(spark, dictionaries):
    assert list(dictionaries) == ["south", "north", "east"]
    cases = [(size, language) for size in (4, 30, 500) for language in SYLLABLES]
    texts = [
        generate_text(size, 1000 + size, language).upper() for size, language in cases
    ]
    result = sorted(identify_language(documents(spark, texts), dictionaries).collect())
    assert [row.lang_pred for row in result] == [language for _, language in cases]
    assert all(0.01 <= row.score <= 1 and not row.rejected for row in result)


def test_rejects_low_margins_and_marks_texts_without_letters_undetermined(
    spark, dictionaries
):
    texts = [None, "", "12 + 34 🎉", "12 + 34 🎉", "ひらがなだけのぶんしょう"]
    docs_df = documents(spark, texts, ids=[None] * 5).withColumn("score", lit("mine"))
    result_df = identify_language(docs_df, dictionaries).select(
        "lang_pred", "score", "rejected"
    )
    assert Counter(map(tuple, result_df.collect())) == {
        ("und", 0, True): 4,
        ("south", 0, True): 1,
    }


@pytest.mark.parametrize(("known", "expected"), [([], "und"), (["north"], "north")])
def test_classifies_long_text_with_zero_or_one_dictionary(
    spark, dictionaries, known, expected
):
    docs_df = documents(spark, [generate_text(200_000, 1)])
    result_df = identify_language(docs_df, {name: dictionaries[name] for name in known})
    assert collect_column_by_id(result_df, "lang_pred") == [expected]


def test_identifies_dominant_language_of_long_text_regardless_of_prefix(
    spark, dictionaries
):
    pairs = list(permutations(SYLLABLES, 2))
    texts = [
        f"{generate_text(20_000, 1, prefix_lang)} {generate_text(200_000, 2, main_lang)}"
        for prefix_lang, main_lang in pairs
    ]
    result_df = identify_language(documents(spark, texts), dictionaries)
    assert collect_column_by_id(result_df, "lang_pred") == [
        main_lang for _, main_lang in pairs
    ]


def test_raises_when_max_languages_is_exceeded(spark):
    labelled_df = table(spark, LABELLED_SCHEMA, [(n, "word", str(n)) for n in range(3)])
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_dictionaries(labelled_df, max_languages=2)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [str(n) for n in range(300)], ids=[n // 30 for n in range(300)]
    )
    samples = [
        sorted(sample_documents(docs_df.repartition(n), 40).collect()) for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_forest_learns_feature_interaction_and_matches_manual_tree_traversal():
    samples = np.random.default_rng(0).random((3000, 4))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 2] > 0.6)).astype(int)
    forest = fit_forest(samples[:2000], labels[:2000])
    assert ((forest.probability(samples[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97

    for sample in samples[:20]:
        margin = forest.prior
        for features, thresholds, leaves in zip(*forest[:3]):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert forest.probability(sample[None])[0] == pytest.approx(
            1 / (1 + np.exp(-margin))
        )


def test_quality_model_tolerates_noisy_labels_and_scores_every_row(spark):
    # Low-quality texts are synthetic: pipe-delimited words or a single repeated word.
    def make_text(n):
        return [
            generate_text(80, n),
            " | ".join(words(80, n)),
            generate_text(40, n),
            f"{generate_text(1, n)} " * 80,
        ][n % 4]

    labels = [(n, 1 - n % 2) for n in range(80)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 7),
    ]
    model = train_quality_model(
        documents(spark, list(map(make_text, range(80)))),
        table(spark, "doc_id long, quality int", labels),
        max_examples=60,
    )
    unseen_texts = [
        *map(make_text, range(100, 140)),
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 1),
    ]
    docs_df = documents(spark, unseen_texts).withColumn("score", lit("mine"))
    scores = collect_column_by_id(score_quality(docs_df.union(docs_df), model), "score")
    assert scores[::2] == scores[1::2] and all(0 <= score <= 1 for score in scores)
    assert [score >= 0.5 for score in scores[:80:2]] == [True, False] * 20
    assert scores[80] == scores[82], "a null text scores as the empty one"
