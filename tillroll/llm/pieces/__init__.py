"""SentencePiece encoding with streaming Viterbi, and decoding."""
