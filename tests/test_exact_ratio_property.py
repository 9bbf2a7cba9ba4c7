"""Money ratios equal exact decimal division rounded once, halves away from zero,
for any sign and size of inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adcredit.functions.columns import exact_ratio

pairs = st.lists(
    st.tuples(
        st.integers(min_value=-(10**15), max_value=10**15),
        st.one_of(st.integers(min_value=-(10**9), max_value=10**9), st.just(0)),
        st.sampled_from([1, 100]),
    ),
    min_size=1,
    max_size=60,
)


def expected(n, d, scale):
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        return (Decimal(n * scale) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=pairs)
def test_exact_ratio_matches_decimal_arithmetic(spark, rows):
    for scale in (1, 100):
        chosen = [(n, d) for n, d, s in rows if s == scale]
        if not chosen:
            continue
        df = spark.createDataFrame(chosen, "n bigint, d bigint")
        got = [r.r for r in df.select(exact_ratio("n", "d", scale).alias("r")).collect()]
        assert got == [expected(n, d, scale) for n, d in chosen]
