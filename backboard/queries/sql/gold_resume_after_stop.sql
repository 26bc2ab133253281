WITH silver AS ${replace_runs}
FROM ${gold_run_totals}
