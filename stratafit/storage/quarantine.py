"""Quarantine handling for rejected input rows."""

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from stratafit.errors import RejectedInputError
from stratafit.plans.lineage import observe_metrics
from stratafit.storage.versions import publish_table

log = logging.getLogger(__name__)

MAX_EXAMPLE_CHARS = 200


@dataclass
class Quarantine:
    """Counts and logs rejected rows, writes them under ``path`` if set, and raises if ``strict``.

    Operators accept it as an optional argument. Without one they drop the same rows but skip the
    extra pass needed to report them. ``counts`` holds the number of rejected rows per category.
    """

    path: str | None = None
    strict: bool = False
    counts: dict[str, int] = field(default_factory=dict)
    prefix: str = ""

    def section(self, name: str) -> "Quarantine":
        """Return a prefixed view of this quarantine, to track a category separately per input."""
        return replace(self, prefix=f"{self.prefix}{name}_")

    def take(
        self, category: str, rejected_df: DataFrame, count: int | None = None
    ) -> None:
        """Record rejected rows, which have a ``reason`` column; pass ``count`` if already known."""
        category = self.prefix + category
        if self.path:
            rejected_df, observation = observe_metrics(rejected_df, n="count(*)")
            rejected_df = publish_table(rejected_df, f"{self.path}/{category}")
            count = observation.get["n"]
        elif count is None:
            count = rejected_df.count()
        self.counts[category] = count
        label = category.replace("_", " ")
        if count and self.strict:
            example = str(rejected_df.first().asDict())[:MAX_EXAMPLE_CHARS]
            raise RejectedInputError(
                f"{count} {label} rejected in strict mode, such as {example}"
            )
        if count:
            log.warning("left out %d %s", count, label)
