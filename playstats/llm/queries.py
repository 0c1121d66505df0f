"""Predefined jobs over a folder of corpus tables: functions of `(spark, data_dir)` that return a DataFrame.

Each job applies one operator to a whole table and returns a result for every row. Large outputs, such as token
ids and payloads, are reported as digests, so that two runs or two copies of a corpus can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    assert_true,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from playstats.llm import (
    decontamination,
    packed_tokens,
    quality,
    secret_scan,
    simhash,
    token_counts,
    warc,
)
from playstats.llm.batches import sanitize_text
from playstats.llm.chunk_table import ChunkTable
from playstats.llm.corpus import held_out, read_table, resolve_tokenizer_path
from playstats.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from playstats.llm.language import LanguageModel
from playstats.llm.sentence_pieces import SentencePieceModel, with_round_trip
from playstats.llm.word_tokenizer import WordTokenizer
from playstats.operators.relational import with_column_computed_once
from playstats.scratch import materialize, create_temp_dir

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    max_labelled: int = 10_000,
    reject_share: float | None = None,
) -> DataFrame:
    """Score every document for quality, training on at most `max_labelled` labels that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    labels = labels.filter(~held_out())
    ranker = quality.fit_ranker(
        documents, quality.preferences_from_labels(labels, max_labelled)
    )
    strengths = materialize(
        documents.select("doc_id", ranker.strength("text").alias("strength"))
    )
    score = quality.win_probability(
        col("strength"), quality.choose_threshold(strengths, labels, reject_share)
    )
    predicted = (score >= 0.5).cast("int")
    return strengths.select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least `threshold`, and mark one per group as kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), IndexSettings(threshold)
    )


def masked_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document, then update the counts incrementally after masking secrets.

    `reencoded_chars` is the number of characters that had to be re-encoded.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    table = ChunkTable.build(
        documents,
        WordTokenizer.load(resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)),
    )
    documents = with_column_computed_once(
        documents,
        "masks",
        secret_scan.build_masking_edits(secret_scan.find_secret_spans("text")),
    )
    # Materialise every token tree, but keep the text only for rows that will be edited.
    text_to_edit = when(size("masks") > 0, col("text"))
    trees = token_counts.with_token_trees(documents, table).withColumn(
        "text", text_to_edit
    )
    counts_df = materialize(trees).withColumn("n_tokens", token_counts.token_count())
    return token_counts.apply_edits(counts_df, col("masks"), table).select(
        "doc_id",
        col("n_tokens").cast("long"),
        size("masks").cast("long").alias("n_edits"),
        token_counts.token_count().cast("long").alias("n_tokens_edited"),
        "reencoded_chars",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and maximum overlap scores."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = ("score", "question_overlap", "answer_overlap")
    return decontamination.with_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the pattern-based findings.

    Pattern spans cover the full match, so an assignment's span starts at the key name.
    """
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans,
            lambda span: format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return array_join(entries, ",")

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_column_computed_once(
        documents, "found", secret_scan.find_secret_spans("text", whole_matches=True)
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids and decode them back to text."""
    model = SentencePieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return with_round_trip(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    end_id: int = 1,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, to bit-packed files, and read them back.

    If `folder` is omitted, the files go to a temporary directory that lasts until the application exits.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = WordTokenizer.load(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    encode = ChunkTable.build(documents, tokenizer).text_ids
    folder = folder or create_temp_dir(spark, "tokens")
    packed_tokens.write_packed(
        documents,
        sanitize_text("text"),
        folder,
        tokenizer.vocabulary_size(),
        encode,
        end_id,
    )
    return packed_tokens.read_packed(spark, folder, as_bytes=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def page_archives(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and read them back.

    A corrupt record fails the job. If `folder` is omitted, the files go to a temporary directory that lasts
    until the application exits.
    """
    folder = folder or create_temp_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    is_valid = assert_true(
        isnull("fault"), concat_ws(": ", "record_id", "fault")
    ).isNull()
    captures = warc.assemble_captures(
        warc.read_records(warc.list_archive_files(spark, folder))
    )
    summary_df = captures.filter(is_valid).select(
        *("record_id", "record_type", "original_id", "page_id", "segments"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    return warc.resolve_revisits(
        materialize(summary_df), ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        *(
            "page_id",
            "original.payload_bytes",
            "original.payload_digest",
            "record_type",
        ),
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
        "segments",
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within Hamming distance `max_distance`."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on a bounded sample of those that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    prediction = LanguageModel.fit(documents.filter(~held_out())).predict("text")
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id",
        held_out().alias("held_out"),
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )
