"""The ready queries and the pipeline over a folder of small tables made up for the test, odd rows included."""

import hashlib

import pytest

import corpus_pipeline
from caseflow.llm import bpe, lexical, manifest, mixing, packing, quality, simhash, syncmers, topk, warc

GOOD = "The river was calm and the boats came home in the evening with plenty of fish"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    texts = [f"{GOOD} number {i} {'and more ' * (i % 5)}" if i % 2 else f"BUY!!! now {i} $$$ click {i} {i * 7}" for i in range(120)]
    texts += [texts[1], texts[1], None, "", " \n", "Mail ann@example.com today", "long " * 9000, "ＡＢ é"]
    docs = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, i % 2, 0) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, "river boats"), (2, None), (3, "nowhere")], "item_id long, text string"),
        "embeddings": ([(i, [i / 100, -0.5]) for i in range(101)] + [(200, None), (201, [None, 1.0])], "vec_id long, embedding array<float>"),
        "pages": ([(1, "u", "<p>"), (2, None, "<p>"), (3, "u", None)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


QUERIES = {
    quality.document_scores: (128, "doc_id bigint, held_out boolean, score double, predicted int"),
    simhash.documents_near_duplicates: (128, "doc_id bigint, fingerprint string, component_id bigint"),
    packing.packed_documents: (None, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"),
    topk.similar_embeddings: (15, "query_id bigint, rank int, vec_id bigint, score bigint"),
    bpe.token_digests: (128, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"),
    warc.archived_pages: (3, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"),
    syncmers.document_fingerprints: (128, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"),
    mixing.mixed_documents: (128, "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"),
    lexical.benchmark_matches: (10, "item_id bigint, rank int, doc_id bigint, score bigint"),
    manifest.documents_manifest: (128, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"),
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_columns_types_and_rows(spark, folder, query):
    count, columns = QUERIES[query]
    result = query(spark, folder)
    types = {f.name: f.dataType.simpleString() for f in result.schema.fields}
    assert {c.split()[0]: c.split()[1] for c in columns.split(", ")}.items() <= types.items()
    rows = result.collect()
    assert count is None or len(rows) == count


def test_edited_texts_take_their_end_from_the_next_document(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in syncmers.document_fingerprints(spark, folder).collect()}
    for key, text in texts.items():
        following, third = texts[key - 1 if key else max(texts)], len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert found[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[key]["n_chars"] == len(text)
    assert found[1]["fingerprint"] == found[120]["fingerprint"] == found[121]["fingerprint"]


def test_every_stage_of_the_pipeline_keeps_its_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'kept' AS entities")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        assert {r["entities"] for r in after.collect()} == {"kept"}, name
        assert stage(spark, docs.where("false"), folder).count() == 0, name
    packed = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"] for r in packed.collect()}
    assert kept and len(kept & {1, 120, 121}) <= 1 and len({i for i in range(1, 120, 2)} & kept) > 20
