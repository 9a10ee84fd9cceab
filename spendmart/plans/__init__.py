"""The warehouse tables as lazy DataFrame plans: three dimensions and one fact for each feed."""
