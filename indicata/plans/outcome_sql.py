"""Reference SQL (DuckDB dialect) for the deterministic parts of the outcome model."""

from indicata.plans.health_sql import OUTCOME_TRAINING_TABLE

_ROWS = f"""t AS ({OUTCOME_TRAINING_TABLE}),
r AS (SELECT * FROM t WHERE cases IS NOT NULL AND tests IS NOT NULL AND vaccinations IS NOT NULL
      AND recoveries IS NOT NULL AND criticals IS NOT NULL AND hospitalizations IS NOT NULL
      AND deaths IS NOT NULL)"""


def _scaled(c: str) -> str:
    return (f"CASE WHEN stddev_samp({c}) OVER () = 0 THEN 0.0 "
            f"ELSE {c} / stddev_samp({c}) OVER () END AS scaled_{c}")


SCALE_FEATURES_ROWS = f"""WITH {_ROWS}
SELECT unit_id, obs_date, {_scaled('cases')}, {_scaled('hospitalizations')},
       {_scaled('vaccinations')}, {_scaled('tests')}, {_scaled('criticals')} FROM r"""
