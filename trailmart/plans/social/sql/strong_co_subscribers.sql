-- Pairs with at least three common channels.
SELECT user_left, user_right, shared_channels, in_contact FROM @co_subscribers WHERE shared_channels >= 3
