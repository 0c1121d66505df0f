"""Tests for the built-in jobs and the pipeline on the sample corpus, edge-case tables and empty tables."""

import hashlib
import re
import zlib
from itertools import accumulate, combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from playstats.llm import queries, secret_scan, statements
from playstats.llm.corpus import read_table, resolve_tokenizer_path
from playstats.scratch import materialize
from playstats.session import run_concurrently
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    reference_components,
    table,
    values,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, rows

JOBS = {
    queries.quality_scores: "documents",
    queries.embedding_groups: "embeddings",
    queries.masked_token_counts: "documents",
    queries.benchmark_leaks: "documents",
    queries.secret_findings: "documents",
    queries.piece_round_trips: "documents",
    queries.packed_token_files: "documents",
    queries.page_archives: "pages",
    queries.simhash_groups: "documents",
    queries.document_languages: "documents",
}
STATEMENTS = {
    queries.embedding_groups: statements.EMBEDDING_GROUPS_SQL,
    queries.secret_findings: statements.PATTERN_SECRETS_SQL,
    queries.page_archives: statements.PAGE_ARCHIVES_SQL,
}
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(spark, output_dir, **records) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        df = table(spark, schema, records.get(name, []))
        (df if name == "labels" else with_conflicting_columns(df)).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def run_all(spark, data_dir: str) -> dict:
    return dict(
        zip(
            JOBS,
            run_concurrently(
                spark, lambda job: materialize(job(spark, data_dir)), JOBS
            ),
        )
    )


def assert_matches_sql(result, job, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register(
            JOBS[job], read_table(result.sparkSession, data_dir, JOBS[job]).toArrow()
        )
        expected = connection.sql(STATEMENTS[job])
        assert_same_rows(rows(result, *expected.columns), expected.fetchall())


@pytest.fixture(scope="module")
def borderline_corpus(spark, tmp_path_factory):
    """Write a corpus with boundary cases on both sides of each rule's threshold. All credentials are fake."""
    secrets = [
        f"😀 Api_Key' : \"{'a1' * 12} x AKIA{'Z' * 16}",
        f"AKIA{'Z' * 15} {'f' * 23} token=short é TOKEN=enough",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *secrets,
        "\n".join(secrets * 3),
        "secret=token=abcdef",
        "\u017fecret=abcdef",
    ]
    pages = [
        None,
        "",
        *(
            "é" * (size // 2) + "x" * (size % 2)
            for size in (99, 100, 16_276, 16_277, 70_000)
        ),
    ] * 3
    chain = [
        [np.cos(angle), np.sin(angle), 0.0]
        for angle in (0.0, 0.0, 0.45, 0.9, 1.352, 3.0)
    ]
    vectors = [
        *chain,
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [np.nan, 0.0, 0.0],
        [np.inf, 0.0, 0.0],
        [1.0, 0.0],
    ] * 2
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("borderline"),
        documents=enumerate(texts),
        pages=[
            (-index, "https://example.org/", html) for index, html in enumerate(pages)
        ],
        embeddings=enumerate(vectors),
    )


@pytest.fixture(scope="module")
def results(spark):
    return run_all(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def documents(spark):
    return read_table(spark, get_data_dir("sf0.01"), "documents")


@pytest.mark.parametrize("job", STATEMENTS)
def test_results_match_reference_sql(spark, results, borderline_corpus, job):
    assert_matches_sql(results[job], job, get_data_dir("sf0.01"))
    assert_matches_sql(job(spark, borderline_corpus), job, borderline_corpus)


def test_quality_model_has_high_recall_on_held_out_labels(spark, results):
    scores = results[queries.quality_scores]
    for doc_id, held_out, score, predicted in rows(scores):
        assert (
            held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    eval_df = scores.filter("held_out").join(
        read_table(spark, get_data_dir("sf0.01"), "labels"), "doc_id"
    )
    recalls = rows(
        eval_df.groupBy("quality").agg(
            avg((col("predicted") == col("quality")).cast("int"))
        )
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)


def test_language_detection_is_accurate_on_held_out_documents(results, documents):
    eval_df = (
        results[queries.document_languages].filter("held_out").join(documents, "doc_id")
    )
    assert eval_df.filter("lang_pred = lang").count() >= 0.97 * eval_df.count() > 0


def test_held_out_labels_do_not_leak_into_training(spark, results, documents, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, get_data_dir("sf0.01"), "labels")
    flipped_quality = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corrupted_lang = when(is_held_out, "xx").otherwise(col("lang"))
    documents.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for job in (queries.quality_scores, queries.document_languages):
        assert values(job(spark, str(tmp_path)), "score") == pytest.approx(
            values(results[job], "score"), abs=1e-5
        )


def test_digests_match_tokenizer_libraries(results, documents):
    texts = values(documents, "text")
    processor = SentencePieceProcessor(
        str(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE))
    )
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(processor.decode(ids)))
        for ids in processor.encode(texts)
    ]
    assert [row[1:] for row in rows(results[queries.piece_round_trips])] == expected

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    encoded = [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    checksums = (
        zlib.crc32(b"".join(value.to_bytes(4, "little") for value in ids))
        for ids in encoded
    )
    expected = list(
        zip(accumulate(map(len, encoded), initial=0), map(len, encoded), checksums)
    )
    assert [row[1:] for row in rows(results[queries.packed_token_files])] == expected


def test_token_counts_match_tokenizer_before_and_after_masking(results, documents):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    counts = results[queries.masked_token_counts]
    for column, df in (
        ("n_tokens", documents),
        ("n_tokens_edited", secret_scan.mask_secrets(documents)),
    ):
        assert values(counts, column) == list(
            map(len, tokenizer.encode_batch(values(df, "text")))
        )
    assert not counts.filter("n_tokens != n_tokens_edited").isEmpty()


def test_flags_documents_containing_benchmark_items(spark, results, documents):
    items = [
        text.casefold()
        for (text,) in rows(
            read_table(spark, get_data_dir("sf0.01"), "benchmark"), "text"
        )
    ]
    expected = [
        any(item in text.casefold() for item in items)
        for text in values(documents, "text")
    ]
    assert values(results[queries.benchmark_leaks], "contaminated") == expected and any(
        expected
    )


def test_archived_payloads_match_source_pages(spark, results):
    pages = rows(read_table(spark, get_data_dir("sf0.01"), "pages"), "page_id", "html")
    expected = [(page_id, len(html.encode()), sha256(html)) for page_id, html in pages]
    assert (
        rows(
            results[queries.page_archives], "page_id", "payload_bytes", "payload_digest"
        )
        == expected
    )


def test_simhash_groups_match_brute_force(results):
    doc_ids, fingerprints, components = zip(*rows(results[queries.simhash_groups]))
    assert all(
        re.fullmatch("[0-9a-f]{16}", fingerprint) for fingerprint in fingerprints
    )
    pairs = combinations(
        enumerate(int(fingerprint, 16) for fingerprint in fingerprints), 2
    )
    edges = [
        (i, j) for (i, left), (j, right) in pairs if (left ^ right).bit_count() <= 3
    ]
    assert (
        list(components)
        == [doc_ids[root] for root in reference_components(len(doc_ids), edges)]
        and edges
    )


def test_secret_digest_covers_only_pattern_spans(results):
    for _, *counts, digest, spans in rows(results[queries.secret_findings]):
        pattern_spans = [
            span for span in spans.split(",") if span and not span.startswith("entropy")
        ]
        assert digest == sha256(",".join(pattern_spans))
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in ("assign", "access", "hex")
        ]


def test_assignment_span_includes_name_and_value(spark, tmp_path):
    # All credentials are fake.
    cases = {
        "😀 Token = 'enough'": "assign:2:17",
        f"passwd:{'f' * 24}": "assign:0:31,hex:7:31",
        "password=short secret=token=abcdef": "assign:15:34",
    }
    findings = queries.secret_findings(
        spark, write_corpus(spark, tmp_path, documents=enumerate(cases))
    )
    expected = [
        (doc_id, 1, spans, sha256(spans)) for doc_id, spans in enumerate(cases.values())
    ]
    assert rows(findings, "doc_id", "n_assign", "spans", "base_sha256") == expected


@pytest.mark.parametrize("copies", [0, 2])
def test_jobs_return_one_row_per_input_row_on_edge_cases(
    spark, tmp_path, results, copies
):
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 2), 3]
    records = {
        "documents": [
            (doc_id, text, [None, "a", "b"][len(text or "") % 3])
            for doc_id, text in zip(ids, EDGE_CASE_TEXTS)
        ],
        "labels": [
            (None, 1),
            (0, None),
            *((doc_id, doc_id % 2) for doc_id in range(9)),
        ],
        "benchmark": list(zip(ids, EDGE_CASE_TEXTS)),
        "embeddings": [(None, None), (1, [1.0, 2.0]), (1, [None, 2.0]), (2, [])],
        "pages": list(zip(ids, EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)),
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        **{name: table_rows * copies for name, table_rows in records.items()},
    )
    for job, result in run_all(spark, data_dir).items():
        key = result.columns[0]
        assert rows(result, key) == rows(
            read_table(spark, data_dir, JOBS[job]), key
        ), job.__name__
        assert result.dtypes == results[job].dtypes
        assert (
            result.drop(key, "refers_to", "component_id").dropna().count()
            == result.count()
        ), job.__name__
    assert corpus_pipeline.run(spark, data_dir).isEmpty() == (copies == 0)


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    # The spam text and the password are synthetic test data.
    texts = {
        doc_id: (
            "### BUY!!! " * (doc_id + 9)
            if doc_id % 4 == 0
            else generate_prose(doc_id, 400)
        )
        for doc_id in range(60)
    }
    texts |= {
        61: texts[1],
        62: texts[2].replace("\n", " \n"),
        63: f"{generate_prose(63, 300)} {generate_prose(1000, 30)}",
    }
    texts |= {
        65: f"{generate_prose(65, 400)} password = not-a-real-one {generate_prose(66, 9)}"
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)],
        benchmark=[(1, generate_prose(1000, 30))],
    )
    docs, dropped_ids = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, data_dir))
        assert stage_output.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(set(values(docs, "doc_id")) - set(values(stage_output, "doc_id")))
        )
        docs = stage_output
    assert dropped_ids == [list(range(0, 60, 4)), [61, 62], [63], []]

    encoded = corpus_pipeline.run(spark, data_dir)
    expected = [
        texts[doc_id].replace("not-a-real-one", "[SECRET]")
        for doc_id in values(docs, "doc_id")
    ]
    assert (
        SentencePieceProcessor(
            str(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE))
        ).decode(values(encoded, "ids"))
        == expected
    )
    assert all(values(encoded, "lossless"))
