import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.llm.test_packing import count_contiguous_sequences


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a pipeline runner that returns the output rows and each stage's input by name."""

    def run_pipeline(docs_df):
        stage_inputs = {}

        def wrap_stage(name, stage):
            def stage_spy(spark, input_df, sf_dir):
                stage_inputs[name] = input_df.collect()
                return stage(spark, input_df, sf_dir)

            return name, stage_spy

        stages = [wrap_stage(*stage) for stage in corpus_pipeline.STAGES]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        with_lengths_df = docs_df.selectExpr("*", "length(text) AS n_chars")
        with_lengths_df.write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = spark.createDataFrame(
            [(0, 0), (None, 1), (1, None)], "doc_id long, toxic int"
        )
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return corpus_pipeline.run(spark, str(tmp_path)).collect(), stage_inputs

    return run_pipeline


def test_every_stage_takes_effect_and_clean_documents_pass_unchanged(spark, run):
    rng = random.Random(11)
    clean = {
        n: f"{generate_text(rng, 60)}\n{generate_text(rng, 40)}" for n in range(150)
    }
    # Synthetic toxic text, a duplicate line, a shared passage, and two texts differing in whitespace.
    toxic = {
        200 + n: f"{generate_text(rng, 50)} vile idiot, stupid scum" for n in range(20)
    }
    line = generate_text(rng, 9)
    passage = generate_text(rng, 55)
    long_text = generate_text(rng, 300)
    duplicates = {
        300: f"{line}\nfirst ending",
        301: f"{line}\nsecond",
        302: f"{passage} {(unique_text := generate_text(rng, 200))}",
        303: f"{generate_text(rng, 200)} {passage}",
        304: long_text,
        305: long_text.replace("7 ", "7\n"),
    }
    pieces, stage_inputs = run(
        documents(spark, [*(clean | toxic | duplicates).items(), *EDGE_CASE_ROWS])
    )

    input_texts = {
        name: {row.doc_id: row.text for row in rows}
        for name, rows in stage_inputs.items()
    }
    assert (
        input_texts["toxicity"].keys() - input_texts["line_dedup"].keys()
        == toxic.keys()
    )
    assert (
        input_texts["simhash_near_dedup"][301] == "second"
        and 305 in input_texts["simhash_near_dedup"]
    )
    assert 305 not in input_texts["substring_dedup"]
    assert (
        input_texts["best_fit_packing"].items()
        >= (clean | {302: unique_text, 304: long_text}).items()
    )
    for row in stage_inputs["best_fit_packing"]:
        assert list(row.asDict()) == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_chars"]
        assert row.text is None or row.n_chars == len(row.text)
    assert sum(piece.piece == 0 for piece in pieces) == len(
        stage_inputs["best_fit_packing"]
    )
    assert all(len(piece.token_ids) == 4 * piece.length for piece in pieces)
    assert count_contiguous_sequences(pieces, 1024) < len(pieces)


def test_handles_empty_input(spark, run):
    assert run(documents(spark, []))[0] == []
