"""``DataFrame -> DataFrame`` building blocks: filters, joins, aggregates,
deduplication, newest quarters, audits and surrogate keys."""
