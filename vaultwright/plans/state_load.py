"""Records after each load what holds of every character, beside the vault's own tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.operators.character_state import CHARACTER, STATE, state_changes, staged_states, states_from_history
from vaultwright.operators.vault import timestamp_literal, with_audit
from vaultwright.plans.ingest import EmptyExtractError
from vaultwright.plans.vault_load import DEFAULT_RECORD_SOURCE, current_load_ts
from vaultwright.session import work_dir
from vaultwright.sources.tables import TableStore

STATE_TABLE = "satellite_character_state"


def load_states(stg: DataFrame, vault: dict[str, DataFrame], store: TableStore, load_ts=None,
                record_source: str = DEFAULT_RECORD_SOURCE) -> DataFrame:
    """Append to ``satellite_character_state`` the characters whose state differs from their latest one there.

    Returns them as (character_hash_key, change, *STATE). The first load starts from the history that ``vault``
    holds of earlier loads. Staging must be a whole snapshot, since characters missing from it count as gone; one
    without any id is refused. So is a load time at or before that of a recorded state, unless nothing changes.
    """
    spark, load_ts = stg.sparkSession, load_ts or current_load_ts()
    load_time = timestamp_literal(load_ts)
    if stg.where("id IS NOT NULL").isEmpty():
        raise EmptyExtractError("no character in staging; states not changed")
    if not store.exists(STATE_TABLE):
        earlier = {t: df.where(F.col("load_timestamp") < load_time) for t, df in vault.items()}
        store.overwrite(states_from_history(earlier), STATE_TABLE)
    states = store.read(STATE_TABLE)
    # Written first: read again after the append, the changes would be none.
    changes = TableStore(spark, work_dir(spark, "state-changes")).materialize(state_changes(staged_states(stg), states), "changes")
    if not changes.isEmpty():
        if not states.where(F.col("load_timestamp") >= load_time).isEmpty():
            raise ValueError("a state of this load time or a later one is already recorded")
        added = with_audit(changes, load_ts, record_source)
        store.append(added.select(CHARACTER, "load_timestamp", "record_source", *STATE), STATE_TABLE)
    return changes
