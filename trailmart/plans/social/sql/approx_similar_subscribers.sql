-- Pairs of users with four or more channels each, at least half of all their channels in common.
SELECT user_left, user_right, shared_channels / (left_channels + right_channels - shared_channels) AS jaccard
FROM @co_subscribers
WHERE least(left_channels, right_channels) >= 4 AND jaccard >= 0.5
