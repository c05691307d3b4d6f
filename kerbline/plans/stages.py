"""Run all stages from feed responses to gold as a single resumable pipeline."""

from pyspark.sql import DataFrame

from kerbline.plans.gold import silver_to_gold
from kerbline.plans.landing import land_vehicles, refresh_network
from kerbline.plans.silver import bronze_to_silver
from kerbline.plans.steps import Counts, run_concurrently
from kerbline.sources.lake import Lake
from kerbline.sources.tables import CompletionLog

# Stages in the same group do not depend on each other.
_STAGE_GROUPS = (("vehicles", "network"), ("silver",), ("gold",))
STAGES = tuple(stage for group in _STAGE_GROUPS for stage in group)


def feeds_to_gold(
    vehicle_polls: DataFrame,
    network_polls: DataFrame,
    lake: Lake,
    run_name: str,
    only: str | None = None,
) -> Counts:
    """Run the stages that have not yet completed for ``run_name``.

    Set ``only`` to one of ``STAGES`` to run just that stage. It always runs and is not recorded as
    completed, since its upstream stages may not have run.
    """
    jobs = {
        "vehicles": lambda: land_vehicles(vehicle_polls, lake.bronze),
        "network": lambda: refresh_network(network_polls, lake.bronze),
        "silver": lambda: bronze_to_silver(
            lake.bronze.vehicles.read(),
            lake.bronze.network.read(),
            lake.silver,
            rebuild=True,
        ),
        "gold": lambda: silver_to_gold(lake.silver, lake.gold),
    }
    if only is not None:
        return jobs[only]()

    completed = CompletionLog(lake.root / "_runs" / run_name)
    counts = {}
    for group in _STAGE_GROUPS:
        pending = {stage: jobs[stage] for stage in group if stage not in completed}
        for stage, stage_counts in run_concurrently(lake.root.spark, **pending).items():
            completed.record(stage)
            counts |= stage_counts
    return counts
