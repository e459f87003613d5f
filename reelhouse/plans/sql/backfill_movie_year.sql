{backfilled}
