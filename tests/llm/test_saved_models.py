"""Test that models produce the same results after a save/load round trip."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from nightgate.llm.language import MIN_FIT, Prototypes
from nightgate.llm.neighbours import HashIndex
from nightgate.llm.rule_ensemble import RuleEnsemble
from tests.llm.corpus import documents, embeddings, generate_text
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "rows",
    [
        [(1, generate_text(1, 300), "xx"), (2, "the children are in the garden", "en")],
        [],
    ],
)
def test_loaded_prototypes_predict_same_languages(spark, tmp_path, rows):
    prototypes = Prototypes.learn(documents(spark, rows))
    texts = pa.array([generate_text(2, 40), "the garden", "ξένη", ""])
    prototypes.save(spark, str(tmp_path))
    assert Prototypes.load(spark, str(tmp_path)).nearest(
        texts, MIN_FIT
    ) == prototypes.nearest(texts, MIN_FIT)


def test_rule_ensemble_round_trips_and_rejects_overwrite(spark, tmp_path):
    features = dict(zip("ab", np.random.default_rng(0).random((2, 300))))
    model = RuleEnsemble.fit(
        features, ((features["a"] > 0.3) & (features["b"] < 0.6)).astype(float)
    )
    model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        RuleEnsemble(0.0, {}).save(spark, str(tmp_path))
    assert model.weights and RuleEnsemble.load(spark, str(tmp_path)) == model


def test_loaded_index_finds_same_neighbours(spark, tmp_path):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(0).normal(size=(60, 8)).tolist())
    )
    index = HashIndex.build(embeddings_df)
    path = str(tmp_path / "index [1]")
    index.save(path)
    assert_same_rows(
        HashIndex.load(spark, path).search(embeddings_df, 3, 20),
        index.search(embeddings_df, 3, 20),
    )
