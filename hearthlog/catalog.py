"""Registry that maps job names to job functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthlog.plans.deliveries import jobs as deliveries
from hearthlog.plans.forms import jobs as forms
from hearthlog.plans.labelling import jobs as labelling
from hearthlog.plans.learning import jobs as learning
from hearthlog.plans.quality_control import jobs as quality_control
from hearthlog.plans.readings import jobs as readings
from hearthlog.plans.reconciliation import jobs as reconciliation
from hearthlog.plans.signals import jobs as signals
from hearthlog.plans.usage import jobs as usage
from hearthlog.streaming import jobs as streaming

JOB_MODULES = (
    quality_control,
    deliveries,
    readings,
    forms,
    reconciliation,
    usage,
    labelling,
    signals,
    learning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
