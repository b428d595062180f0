"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import struct
from collections import defaultdict
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from cinestrata.llm import packing
from cinestrata.llm.corpus import DOCUMENT_COLUMNS
from cinestrata.runtime.actions import create_small_dataframe
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import junk, paragraph


def test_pipeline_applies_every_stage_and_retains_only_final_checkpoint(
    spark, tmp_path
):
    rng = Random(1)
    clean_texts = {
        doc_id: paragraph(rng, rng.randint(80, 200)) for doc_id in range(200)
    }
    boilerplate = paragraph(rng, 15)
    passage = paragraph(rng, 55)
    clean_texts[15] += f"\n{boilerplate}"
    clean_texts[20] += f" before {passage}"
    texts = {
        **clean_texts,
        **{doc_id: f"{boilerplate}\n{clean_texts[doc_id]}" for doc_id in range(10, 15)},
        21: f"{clean_texts[21]} {passage}",
        300: clean_texts[30],
        301: f"{clean_texts[31]} edited",
        **{doc_id: junk(rng, 100) for doc_id in range(400, 450)},
    }
    clean_texts[21] += " "
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
    ]
    create_small_dataframe(spark, documents, DOCUMENT_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    positive_labels = pa.array([1] * 150, pa.int32())
    pq.write_table(
        pa.table({"doc_id": range(150), "quality": positive_labels}),
        tmp_path / "labels.parquet",
    )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "tokens").collect()
    )
    restored_tokens = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        sequence = sequences[row.sequence_id]
        restored_tokens[row.doc_id] += struct.unpack_from(
            f"<{row.length}I", sequence, 4 * row.offset
        )
    assert restored_tokens == {
        doc_id: [*brute.token_ids(text), 0] for doc_id, text in clean_texts.items()
    }


def test_n_chars_is_recomputed_for_modified_texts(spark):
    boilerplate = "a made-up notice that is long enough to count"
    documents = [(doc_id, f"{boilerplate}\né", "en", "web", 99) for doc_id in range(5)]
    docs = create_small_dataframe(spark, documents, DOCUMENT_COLUMNS)
    deduped_df = corpus_pipeline.remove_shared_lines(spark, docs, "")
    assert_rows(
        deduped_df,
        [*((doc_id, "é", "en", "web", 1) for doc_id in range(4)), documents[4]],
    )
