"""DataFrame-to-DataFrame transforms: conformance, gate, lineage, canonical
form, rollup and answers, and data-quality reports. None of them writes."""
