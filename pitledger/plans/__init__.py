"""Jobs that span the layers: the daily run, backfills, replays and incremental refreshes."""
