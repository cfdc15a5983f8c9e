from market_lake.plans.lineage import trace_records
from market_lake.plans.pipeline import Pipeline
from market_lake.seeds import create_default_seeds
from tests.builders import day, make_envelope, make_record, table
from tests.support import assert_same_rows


def test_traces_each_record_to_fact_or_drop_reason(spark, lake, warehouse):
    envelopes = [
        make_envelope(1, 1, [make_record("old", 1)]),
        make_envelope(
            2, 1, [make_record("a", 1), make_record("no price", 1, current_price="n/a")]
        ),
        make_envelope(3, 2, [make_record("a", 2), make_record("a", 2)]),
        make_envelope(4, 3, [make_record("a", 3, last_updated=None)]),
        make_envelope(5, 4, [make_record("a", 4, name=None)]),
        make_envelope(6, 5, [make_record("a", 1), make_record("stale", 4)]),
        # Intentionally truncated JSON payload.
        make_envelope(7, 6, '{"data": ['),
        make_envelope(8, 1, [make_record("a", 1)]) | {"object_key": "tmp/raw.json"},
    ]
    pipeline = Pipeline(lake, warehouse, create_default_seeds(spark))

    report = trace_records(
        pipeline,
        table(spark, "bronze_envelopes", envelopes),
        [day(n) for n in range(1, 7)],
    )

    assert_same_rows(
        lake.record_lineage.read().select(
            "envelope_id", "record_index", "outcome", "crypto_key", "date_key"
        ),
        [
            (1, 0, "replaced", None, None),
            (2, 0, "loaded", 1, 20250101),
            (2, 1, "incomplete", None, None),
            (3, 0, "silver_failed", None, None),
            (3, 1, "silver_failed", None, None),
            (4, 0, "gold_failed", None, None),
            (5, 0, "load_refused", None, None),
            (6, 0, "date_taken", None, None),
            (6, 1, "loaded", 2, 20250104),
            (8, 0, "stray", None, None),
        ],
    )
    lineage_outcomes = [
        outcome for outcome in report.outcomes if outcome.stage == "lineage"
    ]
    assert {outcome.status for outcome in lineage_outcomes} == {"done"}
    assert lineage_outcomes[-1].counts == {"unreadable_documents": 1}
