"""Statistical models trained on stored games and live polls."""
