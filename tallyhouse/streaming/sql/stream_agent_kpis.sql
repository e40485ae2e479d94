WITH @update_layers
@leaderboard
