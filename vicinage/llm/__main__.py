from vicinage.cli import main
from vicinage.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
