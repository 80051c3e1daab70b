"""Default settings, used as keyword argument defaults by jobs and operators."""

# Minimum number of rating rows for an artist to be eligible for recommendation.
MIN_RATINGS = 25

# A recommendation list contains 21 artists; the player serves 20 before requesting a new page.
TOP_N = 21
PAGE_SIZE = 20
NUM_NEIGHBOURS = 10

# Ratings assigned to the player's like and dislike buttons, on the 0-10 scale.
LIKE_RATING = 8.0
DISLIKE_RATING = 2.0

# Every session starts with the same artist.
INITIAL_ARTIST = "magica"

# Multi-model setup: the number of nodes and the number of artists each node recommends.
NUM_NODES = 4
NODE_TOP_N = 10

# Dimension of the latent factor vectors.
RANK = 10

# URL prefix for the embedded player; append a track id to it.
PLAYER_URL = "https://player.example/?uri=track%3A"
