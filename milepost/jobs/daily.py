"""Daily job: ingest both feeds, build every layer and run the data quality tests."""

import logging
from collections.abc import Callable
from functools import partial

from milepost.jobs.build import BUILT_LAYERS, build_layers
from milepost.jobs.landing import land_files
from milepost.quality.suite import run_data_tests
from milepost.settings import RunSettings
from milepost.sources.feeds import MEMBER_FEED, REDEMPTION_FEED
from milepost.sources.inbox import Inbox
from milepost.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

_JOB_NAME = "daily_run"


def run_daily(
    warehouse: Warehouse,
    member_inbox: Inbox,
    redemption_inbox: Inbox,
    settings: RunSettings,
) -> list[str]:
    """Run the daily pipeline and return the names of the steps executed by this call.

    Each step commits atomically with its progress marker. After an interruption, a call with the
    same run date resumes at the first incomplete step. Any other call runs every step.
    """
    steps: dict[str, Callable[[Transaction], object]] = {
        "land members": partial(land_files, feed=MEMBER_FEED, inbox=member_inbox),
        "land redemptions": partial(
            land_files, feed=REDEMPTION_FEED, inbox=redemption_inbox
        ),
        **{
            f"build {layer.lower()}": partial(
                build_layers, settings=settings, layers=[layer]
            )
            for layer in BUILT_LAYERS
        },
        "run data tests": run_data_tests,
    }
    run_date = settings.run_date.isoformat()
    last_run_date, num_completed = warehouse.snapshot().progress(_JOB_NAME) or (None, 0)
    if last_run_date != run_date or num_completed == len(steps):
        num_completed = 0

    remaining_steps = list(steps)[num_completed:]
    for step_number, name in enumerate(remaining_steps, start=num_completed + 1):
        log.info(
            "Daily run of %s, step %d of %d: %s",
            run_date,
            step_number,
            len(steps),
            name,
        )
        with warehouse.transaction() as tx:
            steps[name](tx)
            tx.record_progress(_JOB_NAME, [run_date, step_number])
    return remaining_steps
