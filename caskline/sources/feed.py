"""Change data capture (CDC) feed of unconsumed changes to the landing table."""

from pyspark.sql import DataFrame

from caskline.operators.changes import get_cancelled_ids, has_net_change, net_changes
from caskline.schema import KEY, SALE_COLUMNS
from caskline.session import cached
from caskline.sources.bookmark import Bookmark
from caskline.sources.table import Table, Write

_START_POSITION = -1
_ARCHIVE_LABEL = "changes-through-{}"
_COMPACTED_LABEL_PREFIX = "folded-through-"


class ChangeFeed:
    """Incremental consumer of a change log.

    A position is the sequence number of a log write, so reading the feed never opens a consumed file.
    """

    def __init__(self, change_log: Table, bookmark: Bookmark):
        self._log = change_log
        self._bookmark = bookmark

    def position(self) -> int:
        """Return the latest position in the log."""
        return max(
            map(_get_write_position, self._log.current()), default=_START_POSITION
        )

    def consumed(self) -> int:
        """Return the last consumed position."""
        return self._bookmark.load().get("consumed", _START_POSITION)

    def pending(self) -> DataFrame:
        """Return the pending net changes without consuming them."""
        return net_changes(
            self._log.scan(*self._between(self.consumed(), self.position()))
        )

    def has_changes(self) -> bool:
        """Return whether any net change is pending. Runs no Spark job if there are no unconsumed writes."""
        writes = self._between(self.consumed(), self.position())
        return bool(writes) and has_net_change(self._log.scan(*writes))

    def changed_keys(self, end_position: int) -> DataFrame:
        """Return the key of each unconsumed change up to and including ``end_position``.

        Rows that were inserted and then deleted are included, since a merge may have applied the insert in
        between. Such pairs cancel out only in an adopted log, which no merge here has partially processed.
        """
        writes = self._between(self.consumed(), end_position)
        adopted_df = net_changes(
            self._log.scan(*(write for write in writes if write.is_adopted))
        )
        return adopted_df.union(
            self._log.scan(*(write for write in writes if not write.is_adopted))
        ).select(KEY)

    def advance(self, end_position: int) -> None:
        """Mark the log as consumed through ``end_position`` without archiving the changes."""
        self._bookmark.save(consumed=end_position)

    def fold(self) -> None:
        """If the log is fully consumed, compact it into a single write that keeps the latest position."""
        if (
            len(self._log.current()) > 1
            and (end_position := self.position()) == self.consumed()
        ):
            self._log.compact(label=f"{_COMPACTED_LABEL_PREFIX}{end_position}")

    def consume(self, archive: Table, end_position: int | None = None) -> None:
        """Append net changes through ``end_position`` (default: latest) to ``archive`` and mark them consumed.

        Changes logged concurrently stay pending. The range is claimed before the append and committed after
        it, so the next call completes an interrupted one without archiving anything twice.
        """
        end_position = self.position() if end_position is None else end_position
        state = self._bookmark.load()
        consumed_position = state.get("consumed", _START_POSITION)
        for batch_end in (state.get("claimed", _START_POSITION), end_position):
            if batch_end > consumed_position:
                label = _ARCHIVE_LABEL.format(batch_end)
                self._bookmark.save(
                    consumed=consumed_position, claimed=batch_end, label=label
                )
                changes_df = self._log.scan(
                    *self._between(consumed_position, batch_end)
                )
                with cached(get_cancelled_ids(changes_df)) as cancelled_ids_df:
                    archive.append_by_position(
                        net_changes(changes_df, cancelled_ids_df).select(*SALE_COLUMNS),
                        label,
                    )
                self._bookmark.save(consumed=batch_end)
                consumed_position = batch_end

    def archived(
        self, archive: Table, start_position: int, end_position: int
    ) -> list[Write]:
        """Return the ``archive`` writes produced by consuming the range ``(start_position, end_position]``."""
        labels = {
            _ARCHIVE_LABEL.format(batch_end)
            for batch_end in range(start_position + 1, end_position + 1)
        }
        return [write for write in archive.writes() if write.label in labels]

    def _between(self, start_position: int, end_position: int) -> list[Write]:
        return [
            write
            for write in self._log.current()
            if start_position < _get_write_position(write) <= end_position
        ]


def _get_write_position(write: Write) -> int:
    return (
        int(write.label.removeprefix(_COMPACTED_LABEL_PREFIX))
        if write.label.startswith(_COMPACTED_LABEL_PREFIX)
        else write.number
    )
