"""Test sanctions screening and error clustering. All names and watchlist entries are synthetic."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from ledgerlight.analyses import sanctions
from ledgerlight.analyses.error_messages import cluster_errors
from ledgerlight.plans import telemetry
from ledgerlight.runtime import create_local_df
from tests.support import assert_rows, collect_rows, read_stored_records, table

WORDS = "Arvo Belisk Corund Dastel Emrith Fulgor Grabin Hestor".split()


def make_watchlist_df(spark, *names):
    return create_local_df(spark, enumerate(names), "list_id int, listed_name string")


def test_spelling_variants_match_and_other_names_do_not(spark):
    exact_matches = [
        "Zorvath Mellikøv",
        "ZORVATH  MELLIKOV",
        "Mellikov, Zorvath",
        "Zor-Vath Mellikov",
    ]
    fuzzy_matches = [
        "Zorwath Melycov",
        "Zorvath Mellkiov",
        "Zorvat Mellikov",
        "Mellikov Aorvath",
    ]
    non_matches = [
        "Zorvath Brandt",
        "Mellikov",
        "Zorvina Mellikova",
        "Al Bu",
        "",
        " - ",
        None,
    ]
    names = create_local_df(
        spark,
        zip([*exact_matches, *fuzzy_matches, *non_matches] * 2),
        "screened_name string",
    )
    matches = sanctions.match_names(
        names, make_watchlist_df(spark, "Zorvath Mellikov", "Al Bo", "", None)
    )
    scores = {name: score for name, _, _, score in collect_rows(matches)}
    assert matches.count() == len(scores) and scores.keys() == {
        *exact_matches,
        *fuzzy_matches,
    }
    assert all(scores[name] == 1 for name in exact_matches) and all(
        scores[name] < 1 for name in fuzzy_matches
    )


def test_screens_payments_for_every_role(spark, either_path):
    accounts = [
        {"account_id": "A1", "iban": "XX00"},
        {"account_id": "", "iban": None},
        None,
    ]
    profiles = [
        {"profile_id": 1, "user_id": "u", "full_name": "Zorvath Mellikov"},
        {
            "profile_id": 2,
            "user_id": "u",
            "full_name": "Sam Newname",
            "accounts": accounts,
        },
        {
            "profile_id": 3,
            "user_id": "v",
            "full_name": None,
            "accounts": [{"account_id": "B"}],
        },
    ]
    payment_fields = [
        {"user_id": "u", "sender_id": "A1"},
        {"user_id": "v", "sender_id": "B", "receiver_id": "A1"},
        {"iban": "XX00"},
        {"memo": "Gift For Mr Zorvath Melikov Today"},
        {"sender_id": "", "receiver_id": "u", "memo": "Zorvath was here"},
    ]
    payments = [
        {"payment_id": i, **fields} for i, fields in enumerate(payment_fields)
    ] * 10
    alerts = sanctions.screen_against_watchlist(
        table(spark, "customer_profiles", profiles),
        table(spark, "payments", payments),
        make_watchlist_df(spark, "MELLIKOV Zorvath", "Zorvath Mellikof"),
    )
    roles = [
        (0, "ordering_customer"),
        (0, "sender"),
        (1, "receiver"),
        (2, "payee_iban"),
    ]
    assert_rows(
        alerts.select("payment_id", "role", "user_id", "list_id", "hits"),
        [
            (None, "customer", "u", 0, 2),
            *((*role, "u", 0, 2) for role in roles),
            (3, "memo", None, 0, 2),
        ],
    )


def test_screens_memos_regardless_of_name_case_punctuation_and_length(spark):
    matching_memos = [
        "for Zorvath Mellikov",
        "for zorvath mellikov, thanks",
        "Mellikov, Zorvath",
        "rent\nZorvath  Mellikov",
        "to Jan van der Zorv today",
        "Arvo Belisk Corund Dastel Emrith",
        "invoice 7 of fulgorix",
    ]
    non_matching_memos = [
        "Jan van der Berg",
        "Zorvath met Anna Mellikov",
        "",
        "12",
        None,
    ]
    payments = [
        {"payment_id": i, "memo": memo}
        for i, memo in enumerate(matching_memos + non_matching_memos)
    ]
    alerts = sanctions.screen_against_watchlist(
        table(spark, "customer_profiles", []),
        table(spark, "payments", payments),
        make_watchlist_df(
            spark,
            "Zorvath Mellikov",
            "Jan van der Zorv",
            matching_memos[5],
            "Fulgorix",
            None,
        ),
    )
    assert_rows(
        alerts.select("payment_id", "score"),
        [(i, 1.0) for i in range(len(matching_memos))],
    )


def test_customer_with_many_names_and_accounts_produces_one_alert_per_payment(spark):
    names = [" ".join(pair) for pair in combinations(WORDS, 2)]
    profiles = [
        {
            "profile_id": i,
            "user_id": "u",
            "full_name": name,
            "accounts": [{"account_id": f"A{i}"}],
        }
        for i, name in enumerate(names)
    ]
    payment = {
        "payment_id": 1,
        "sender_id": "A7",
        "memo": "Very Lo" + "no" * 100_000 + "ng",
    }
    alerts = sanctions.screen_against_watchlist(
        table(spark, "customer_profiles", profiles),
        table(spark, "payments", [payment]),
        make_watchlist_df(spark, *names),
    )
    payment_alerts = alerts.filter("role != 'customer'")
    assert collect_rows(payment_alerts.select("role", "hits")) == [
        ("sender", len(names))
    ]


def test_errors_cluster_by_cause_across_templates_and_languages(spark, either_path):
    log_messages = [
        "Call to ledger timed out",
        "Call to ledger timed out",
        "Zeitüberschreitung nach 30 s\n\tat line 1",
        "Pool exhausted, timeout after 5 ms",
        "Reply from ledger unreadable (timeout=false)",
        "Reply from rates unreadable (timeout=false)",
        "",
        None,
    ]
    payment_errors = [
        ("Délai dépassé chez ledger", "E0"),
        ("Insufficient funds", "E0"),
        ("Onvoldoende saldo", None),
        ("Mandate 7 withdrawn", "E5"),
        ("MANDATE 8 9 WITHDRAWN ", "E5"),
        ("Vollmacht widerrufen", "E5"),
    ]
    logs = [
        {"log_id": i, "log_level": "ERROR", "message": text}
        for i, text in enumerate(log_messages)
    ]
    payments = [
        {"payment_id": i, "error_message": text, "error_code": code}
        for i, (text, code) in enumerate(payment_errors)
    ]
    logs += [logs[0], {"log_id": 99, "log_level": "INFO", "message": "Fine"}]
    clusters = cluster_errors(
        table(spark, "app_logs", logs), table(spark, "payments", payments)
    )
    members = defaultdict(set)
    for row in clusters.collect():
        members[row.cluster.split()[0], row.cluster_occurrences].add(
            row.wording.split()[0]
        )
    assert members == {
        ("timeout", 4): {"call", "zeitüberschreitung", "délai"},
        ("resource", 1): {"pool"},
        ("reply", 2): {"reply"},
        ("insufficient", 2): {"insufficient", "onvoldoende"},
        ("mandate", 3): {"mandate", "vollmacht"},
    }


@pytest.mark.parametrize("options", [{}, {"causes": {}}])
def test_separates_multiline_errors_by_cause_without_dropping_messages(spark, options):
    messages = [
        "Request failed\nCaused by: connection timed out",
        "Request failed\n\tat a.B.c(B.java:1)\n\tat a.B.d(B.java:2)\nCaused by: deadlock detected",
        "\nInsufficient funds",
        "Unexpected token in JSON",
        "Access token has expired",
    ]
    failed_payments = [
        {"payment_id": i, "error_message": m}
        for i, m in enumerate([*messages, " \n\t"])
    ]
    clusters = cluster_errors(
        table(spark, "app_logs", []),
        table(spark, "payments", failed_payments),
        **options,
    )
    assert_rows(clusters.select("cluster_occurrences"), [(1,)] * len(messages))


def test_every_exported_error_is_assigned_to_one_cluster(spark, export):
    def count_distinct_errors(records, key_col, message_col):
        return len(
            {r[key_col] for r in records if (r[message_col] or "").strip(" \t\r\n")}
        )

    logs = [
        entry
        for entry in read_stored_records(export, "app_logs")
        if entry["log_level"] == "ERROR"
    ]
    templates = telemetry.error_clusters(spark, export).collect()
    assert sum(row.in_logs for row in templates) == count_distinct_errors(
        logs, "log_id", "message"
    )
    assert sum(row.in_payments for row in templates) == count_distinct_errors(
        read_stored_records(export, "payments"), "payment_id", "error_message"
    )
    assert len({row.wording for row in templates}) == len(templates)


def test_typical_errors_form_few_clusters_without_customer_names(spark, sample_export):
    templates = telemetry.error_clusters(spark, sample_export).collect()
    assert 15 <= len({row.cluster for row in templates}) <= 30
    names = {
        profile["full_name"] or ""
        for profile in read_stored_records(sample_export, "customer_profiles")
    }
    surnames = {name.split()[-1].lower() for name in names if name.strip()}
    assert not surnames & {word for row in templates for word in row.wording.split()}
