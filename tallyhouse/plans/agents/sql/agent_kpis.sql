WITH @export_layers
@leaderboard
