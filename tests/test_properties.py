"""Properties of the cleaning and summaries on generated facts with odd rows."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tailpipe.operators.summary import summary_cube, temporal_summary, vehicle_summary
from tailpipe.plans.analysis import clean_facts

SCHEMA = "TOID string, pollutant string, emissions_units string, year int, vehicle_type string, emissions double"

fact = st.tuples(
    st.sampled_from(["osgb1", "osgb0000000000000000", None]),
    st.sampled_from(["nox", "NOX", " pm25", None]),
    st.just("tonnes/year"),
    st.sampled_from([2019, 2025, 2030, None]),
    st.sampled_from(["Taxi", "Car-Diesel", "taxi "]),
    st.one_of(
        st.floats(min_value=-1.0, max_value=1e4, allow_nan=False),
        st.just(0.0),
        st.just(float("nan")),
        st.none(),
    ),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(fact, min_size=1, max_size=120))
def test_cleaning_and_summaries_do_not_depend_on_partitioning(spark, rows):
    facts = spark.createDataFrame(rows, SCHEMA)
    results = []
    for parts in (1, 5):
        cleaning = clean_facts(facts.repartition(parts))
        kept = sorted(map(repr, cleaning.clean.collect()))
        summary = sorted(map(repr, temporal_summary(summary_cube(cleaning.clean)).collect()))
        results.append((kept, summary))
    assert results[0] == results[1]
    present = [r for r in rows if r[5] is not None and r[5] == r[5]]
    kept_rows = cleaning.clean.collect()
    assert len(kept_rows) <= len(present)
    assert {repr(tuple(r)) for r in kept_rows} <= {repr(r) for r in present}
