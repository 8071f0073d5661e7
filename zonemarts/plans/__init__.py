"""The three data marts and the jobs that publish, backfill and update them."""
