"""Run the end-to-end pipeline from monthly files to findings, resuming at a failed stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.jobs import stages
from cabcarbon.jobs.load import FILES_PER_LOAD, read_valid_factors, load_trips
from cabcarbon.sources.files import Journal
from cabcarbon.sources.monthly_files import TripFile
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_all_stages(
    warehouse: Warehouse,
    landing_dir: str,
    files: Sequence[TripFile],
    factor_csv: str,
    rules: CleaningRules = DEFAULT_RULES,
    files_per_load: int = FILES_PER_LOAD,
    by_header: bool = False,
) -> DataFrame:
    """Run the load, clean, transform and report stages, and return a summary of their outputs.

    A stage failure aborts the run and propagates the error. A retry with the same arguments skips
    completed stages that are still up to date. After a successful run, or if the arguments change,
    the next run starts from the first stage.
    """

    def run_load_stage() -> DataFrame:
        factors = read_valid_factors(warehouse, factor_csv, by_header)
        return load_trips(warehouse, landing_dir, files, factors, files_per_load)

    steps: dict[str, Callable[[], DataFrame]] = {
        "load": run_load_stage,
        "clean": lambda: stages.store_clean_trips(
            warehouse, RawTable(warehouse).read(), rules
        ),
        "transform": lambda: stages.store_transformed_trips(warehouse),
        "report": lambda: stages.store_report(warehouse),
    }
    run_args = {
        "landing": landing_dir,
        "files": [file.name for file in files],
        "factor_csv": factor_csv,
        "by_header": by_header,
        "rules": asdict(rules),
    }
    journal = Journal(warehouse.spark, warehouse.path("_runs"))
    last_run = journal.last()
    can_resume = (
        last_run
        and last_run["arguments"] == run_args
        and last_run["finished"] != list(steps)
    )
    finished = last_run["finished"] if can_resume else []
    journal.append({"arguments": run_args, "finished": finished})

    for name, step in steps.items():
        if name in finished and all(
            map(warehouse.is_current, stages.TABLES.get(name, ()))
        ):
            log.info("stage %s had finished before the restart", name)
            continue
        log.info("stage %s starts", name)
        step()
        finished = list(dict.fromkeys([*finished, name]))
        journal.append({"arguments": run_args, "finished": finished})
    return stages.stage_summary(warehouse)
