WITH silver AS ${silver_shots}
FROM ${gold_run_totals}
