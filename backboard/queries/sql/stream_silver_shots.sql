FROM ${silver_shots}
