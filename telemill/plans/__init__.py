"""Export planning: derive sources, extraction windows and requests from the configuration."""
