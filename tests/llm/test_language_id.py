from __future__ import annotations

import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_profiles,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    make_documents,
    generate_words,
    preserves_clashing_columns,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch tz ung ei ör pf",
    "cc": "eau oi ré qu ç aux",
}


def generate_text(language, num_words, seed=0):
    return " ".join(generate_words(num_words, seed, SYLLABLES[language])) + " "


@pytest.fixture(scope="module")
def profiles(spark):
    languages = [*SYLLABLES] * 10
    texts = [
        generate_text(language, 200, seed) for seed, language in enumerate(languages, 1)
    ]
    docs_df = make_documents(
        spark, [*texts, "unlabelled", "123", None], lang=[*languages, None, "dd", "ee"]
    )
    return fit_language_profiles(with_clashing_columns(docs_df))


def test_detects_languages_and_their_proportions(spark, profiles):
    segments = [
        generate_text("aa", 500),
        generate_text("bb", 250),
        generate_text("cc", 120),
    ]
    text_with_foreign_word = (
        generate_text("aa", 200) + generate_text("bb", 1) + generate_text("aa", 200)
    )
    texts = [
        "".join(segments),
        text_with_foreign_word,
        generate_text("cc", 3).upper(),
        generate_text("aa", 5_000) + generate_text("bb", 150_000),
    ]
    mixed, nearly_monolingual, short, very_long = identify_languages(
        make_documents(spark, texts), profiles
    ).collect()

    sizes = [len(segment.encode()) for segment in segments]
    assert profiles.languages == ("aa", "bb", "cc")
    assert [language for language, _ in mixed.languages] == ["aa", "bb", "cc"]
    assert [proportion for _, proportion in mixed.languages] == pytest.approx(
        [size / sum(sizes) for size in sizes], abs=0.02
    )
    assert dict(nearly_monolingual.languages) == {
        "aa": 1.0
    } and nearly_monolingual.score == pytest.approx(1)
    assert (short.lang_pred, very_long.lang_pred) == ("cc", "bb")


def test_edge_case_rows_and_language_filtering(spark, profiles):
    texts = [
        None,
        "",
        "12 + 3 …",
        "совсем другой язык без единого знакомого слова",
        generate_text("bb", 20),
        generate_text("bb", 20),
    ]
    docs_df = with_clashing_columns(
        make_documents(
            spark, [*texts, generate_text("aa", 20)], [0, 1, 2, 3, 4, 4, None]
        )
    )
    rows = identify_languages(docs_df, profiles).collect()
    assert {(row.lang_pred, row.score, len(row.languages)) for row in rows[:3]} == {
        ("und", 0, 0)
    }
    assert rows[3].lang_pred in SYLLABLES and rows[3].score < 0.1
    assert preserves_clashing_columns(rows, but=["score"])

    filtered_rows = filter_by_language(docs_df, profiles).collect()
    assert [row.doc_id for row in filtered_rows] == [
        4,
        4,
        None,
    ] and preserves_clashing_columns(filtered_rows)
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, profiles, wanted=["aa"]).collect()
    ] == [None]


def test_breaks_ties_alphabetically(spark):
    docs_df = make_documents(spark, ["the same text"] * 2, lang=["zz", "yy"])
    row = identify_languages(docs_df, fit_language_profiles(docs_df)).first()
    assert (row.lang_pred, row.score) == ("yy", pytest.approx(0.5))


def test_handles_empty_training_set_and_rejects_too_many_languages(spark):
    empty_profiles = fit_language_profiles(make_documents(spark, [], lang=[]))
    assert identify_languages(make_documents(spark, []), empty_profiles).collect() == []
    assert (
        identify_languages(make_documents(spark, ["words"]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError):
        fit_language_profiles(
            make_documents(
                spark,
                ["a"] * (MAX_LANGUAGES + 1),
                lang=map(str, range(MAX_LANGUAGES + 1)),
            )
        )


def test_query_is_accurate_on_held_out_documents(spark, larger_dir):
    predictions_df = queries.document_languages(spark, larger_dir).where("held_out")
    held_out = predictions_df.join(
        spark.read.parquet(f"{larger_dir}/documents.parquet"), "doc_id"
    ).toPandas()
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.99 and held_out.score.between(0, 1).all()
