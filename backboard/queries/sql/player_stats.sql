WITH silver AS ${silver_shots}
FROM ${player_lines}
