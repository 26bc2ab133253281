WITH silver AS ${silver_shots}
FROM ${game_lines}
