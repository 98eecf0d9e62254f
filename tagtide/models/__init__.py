"""Models trained on tweets and hashtag volumes."""
