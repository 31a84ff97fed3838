"""deedflow: a Spark pipeline for property-sale records.

Raw sale rows (every source field kept as text) are typed, standardized,
flagged and scored into a validated table, which feeds four market tables:
yearly town statistics, quarterly property-type trends with growth, a monthly
price index and headline market metrics.  Reports, a change feed between raw
snapshots and incremental (streaming) loading sit alongside.

Every job is a DataFrame plan; nothing is collected to the driver except
one-row results and table-version pointers.
"""

__all__ = ["schemas", "session"]
