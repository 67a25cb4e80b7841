from collections import Counter

import pytest

from echosift.llm.language_id import LanguageIdentifier
from echosift.llm.masked_lm import MaskedLanguageModel
from echosift.llm.quality import (
    assess_quality,
    fit_references,
    load_references,
    save_references,
)
from tests.llm.corpus import edge_case_rows, prose, table


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 30)
    ]
    return table(spark, [*rows, *edge_case_rows(), (100, "x\x00 x\x00 漢字 漢字")])


@pytest.mark.parametrize(
    "kind, apply",
    [
        (LanguageIdentifier, LanguageIdentifier.identify),
        (MaskedLanguageModel, MaskedLanguageModel.score),
    ],
)
def test_model_round_trip_preserves_predictions(spark, docs, tmp_path, kind, apply):
    model = kind.train(docs)
    path = str(tmp_path / "model")

    model.save(spark, path)

    assert Counter(apply(kind.load(spark, path), docs).collect()) == Counter(
        apply(model, docs).collect()
    )


def test_save_references_overwrites_and_round_trip_preserves_quality_results(
    spark, docs, tmp_path
):
    references = fit_references(docs)
    path = str(tmp_path / "references")

    save_references(spark, {}, path)
    save_references(spark, references, path)

    loaded = load_references(spark, path)
    assert set(loaded) == {"aa", "bb", "und"}
    assert Counter(assess_quality(docs, loaded).collect()) == Counter(
        assess_quality(docs, references).collect()
    )


def test_rejects_wrong_model_type_and_non_model_directory(spark, tmp_path):
    save_references(spark, {}, str(tmp_path / "references"))

    with pytest.raises(ValueError, match="language_references"):
        LanguageIdentifier.load(spark, str(tmp_path / "references"))
    with pytest.raises(FileExistsError):
        save_references(spark, {}, str(tmp_path))
