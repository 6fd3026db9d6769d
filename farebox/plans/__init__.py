"""Jobs that write the layers: landing copies, bronze batch loads, silver and
gold rebuilds, incremental refreshes after a reload, compaction, and the full
refresh that runs them in order. Every write is an overwrite of a well-defined
scope, so any job can be rerun from the start after a failure."""
