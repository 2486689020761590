"""Record the admission outcome of every feed message and quarantine rejects for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from editpulse.operators.admission import ADMITTED, with_outcome
from editpulse.sources.published import publish


def audit_admission(feed: DataFrame, audit_dir: str) -> DataFrame:
    """Write the ``outcomes`` (all messages) and ``quarantine`` tables, and return ``outcomes``.

    Payloads are parsed once. Only rejected payloads are stored, since bronze has the rest.
    """
    is_rejected = col("outcome") != ADMITTED
    classified_df = with_outcome(feed).withColumn(
        "data", when(is_rejected, col("data"))
    )
    outcomes_df = publish(classified_df, f"{audit_dir}/outcomes")
    publish(outcomes_df.filter(is_rejected), f"{audit_dir}/quarantine")
    return outcomes_df
