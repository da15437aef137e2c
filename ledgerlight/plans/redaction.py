"""PII redaction for text, records and documents in the exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from ledgerlight.functions.columns import format_map_entries
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.redaction import chunks, documents, entities, texts
from ledgerlight.redaction.records import redact_records
from ledgerlight.redaction.tagger import EntityTagger, split_train_test, train_tagger
from ledgerlight.runtime import make_temp_path, repartition_if_needed, written
from ledgerlight.sources.tables import read_table

# Fields likely to contain PII, by table.
TEXT_FIELDS = {
    "payments": ("iban", "card.pan", "memo", "error_message"),
    "app_logs": ("message", "context"),
    "case_notes": ("body",),
}


def mask_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask card numbers in payment memos. Numbers that fail the Luhn check are left unchanged."""
    return _mask_category(
        read_table(spark, data_dir, "payments"), "payment_id", "memo", "credit_card"
    )


def mask_ibans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask IBANs in payment error messages."""
    return _mask_category(
        read_table(spark, data_dir, "payments"), "payment_id", "error_message", "iban"
    )


def mask_ssns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask social security numbers in case notes."""
    return _mask_category(
        read_table(spark, data_dir, "case_notes"), "note_id", "body", "ssn"
    )


def mask_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask email addresses in log messages."""
    return _mask_category(
        read_table(spark, data_dir, "app_logs"), "log_id", "message", "email"
    )


def mask_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask international phone numbers in case notes."""
    return _mask_category(
        read_table(spark, data_dir, "case_notes"), "note_id", "body", "phone"
    )


def redact_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask all five PII categories in case notes."""
    return _select_redacted_notes(
        texts.redact_text(_read_case_notes(spark, data_dir), "body")
    )


def redact_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace labelled entities in case notes with entity type placeholders."""
    return _select_redacted_notes(
        texts.redact_spans(_read_case_notes(spark, data_dir), "body", "entities")
    )


def redact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a masked copy of the customer profiles and return its PII columns."""
    profiles = repartition_if_needed(read_table(spark, data_dir, "customer_profiles"))
    return written(redact_records(profiles), out_dir).select(
        "profile_id",
        "full_name",
        "ssn",
        "contact.phone",
        "contact.address.street",
        array_join("contact.emails", "|").alias("emails"),
        array_join("accounts.iban", "|").alias("ibans"),
        array_join("accounts.card_number", "|").alias("card_numbers"),
        format_map_entries("attributes", "|").alias("attributes"),
        "redaction_count",
        array_join("redacted_types", ",").alias("redacted_types"),
    )


def redact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask PII in every string value of the captured JSON responses."""
    responses = repartition_if_needed(
        filter_not_null(read_table(spark, data_dir, "tool_calls"), "response")
    )
    return documents.redact_json(responses, "response").select(
        "call_id",
        "valid_json",
        col("response").alias("redacted_json"),
        array_join("string_values", "|").alias("string_values"),
        "redaction_count",
        array_join("redacted_types", ",").alias("redacted_types"),
    )


def redaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PII occurrences by category for each field in ``TEXT_FIELDS``."""
    tables = {name: read_table(spark, data_dir, name) for name in TEXT_FIELDS}
    tables["case_notes"] = repartition_if_needed(tables["case_notes"])
    report = texts.build_pii_report(
        {name: (tables[name], TEXT_FIELDS[name]) for name in tables}
    )
    return report.withColumn("redacted_types", array_join("redacted_types", ","))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split case notes into chunks that fit an entity detector's input limit."""
    notes = read_table(spark, data_dir, "case_notes").select("note_id", "body")
    return chunks.chunk_documents(notes, "body")


def prefilter_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag case note chunks that may contain PII, so entity detection can skip the rest."""
    notes = _read_case_notes(spark, data_dir)
    tagger = _train_notes_tagger(notes, out_dir or make_temp_path(spark, "entities"))
    may_contain_pii = entities.may_contain_entities("chunk", tagger.prefilter).alias(
        "contains_pii"
    )
    note_chunks = chunks.chunk_documents(notes.select("note_id", "body"), "body")
    return note_chunks.select("note_id", "chunk_no", "begin_offset", may_contain_pii)


def detect_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a detector on the labelled notes and return the entities detected in all notes.

    Saves the detector to ``out_dir/model`` and its test set metrics to ``out_dir/quality``.
    """
    out_dir = out_dir or make_temp_path(spark, "entities")
    notes = _read_case_notes(spark, data_dir)
    (_, test_notes), tagger = split_train_test(notes, "note_id"), _train_notes_tagger(
        notes, out_dir
    )
    detector = entities.with_prefilter(tagger, tagger.prefilter)
    metrics = entities.evaluate_detector(test_notes, "body", "entities", detector)
    metrics.write.parquet(f"{out_dir}/quality")
    detections = entities.detect_entities(notes, "body", detector)
    return detections.select("note_id", "begin_offset", "end_offset", "entity_type")


def redact_two_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Redact case notes by pattern matching, then with a detector trained on the labelled notes."""
    out_dir = out_dir or make_temp_path(spark, "entities")
    notes = _read_case_notes(spark, data_dir)
    tagger = _train_notes_tagger(notes, out_dir)
    return _select_redacted_notes(
        redact_records(
            notes, ["body"], entities.with_prefilter(tagger, tagger.prefilter)
        ),
        "stage_one_count",
        "array_join(stage_one_types, ',') AS stage_one_types",
        "stage_two_count",
    )


def _read_case_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "case_notes"))


def _train_notes_tagger(notes: DataFrame, out_dir: str) -> EntityTagger:
    train_notes, _ = split_train_test(notes, "note_id")
    return train_tagger(train_notes, "body", "entities", f"{out_dir}/model")


def _mask_category(df: DataFrame, key: str, text: str, category: str) -> DataFrame:
    masked = texts.redact_text(df, text, [category])
    return masked.selectExpr(
        key, f"{text} AS masked_text", "redaction_count AS mask_count"
    )


def _select_redacted_notes(notes: DataFrame, *extra_exprs: str) -> DataFrame:
    return notes.selectExpr(
        "note_id",
        "body AS redacted_text",
        *extra_exprs,
        "redaction_count",
        "array_join(redacted_types, ',') AS redacted_types",
    )
