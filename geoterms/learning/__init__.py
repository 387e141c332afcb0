"""Models trained on posts: location, relevance, volume, word similarity and topics."""
