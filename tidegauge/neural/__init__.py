"""Data-parallel training of two small neural networks: an autoencoder and an LSTM forecaster."""
